import os
import re
from collections import Counter

from pyspark.sql import functions as F

from stocktake.llm import fertility

SPACE = r"[\x20\x09-\x0D]"


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_figures_equal_plain_counts(made, documents, vocabularies):
    path = os.path.join(vocabularies, fertility.VOCABULARY_FILE)
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n\nx \n \n", "é 😀# $%\x0b&", "a a a a", "  b", "w" * 5_000_000 + " w"]
    for docs in (made(texts), documents):
        by_id = {row["doc_id"]: row["text"] for row in docs.collect()}
        rows = fertility.with_verdicts(fertility.measure_texts(docs, path)).collect()
        assert len(rows) == docs.count()
        for row in rows:
            expected = brute(by_id[row["doc_id"]])
            assert tuple(row)[1:6] == expected
            assert row["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
            assert not (row["base_failed"] and row["kept"])


def test_odd_spelling_is_rejected_and_prose_kept(made, vocabularies):
    prose = "The committee met on Tuesday to discuss the plans for a new library near the old harbour. Most members " \
            "agreed that the site was suitable, though some asked for a study of the traffic before any work begins. " \
            "They will meet again next month and hope to reach a decision before the summer holidays start in July."
    russian = "В этом году зима пришла рано, и река замёрзла уже в ноябре. Дети катались на коньках, а старики сидели " \
              "у окна и вспоминали прежние морозы. К вечеру поднялся ветер, снег закружился над крышами, и дорога к " \
              "станции совсем исчезла. Только огонёк в доме лесника ещё долго светил путникам сквозь тёмную метель, " \
              "пока не наступило тихое и ясное утро нового дня."
    noise = " ".join(f"{word}#*%&" for word in prose.split())
    path = os.path.join(vocabularies, fertility.VOCABULARY_FILE)
    rows = fertility.with_verdicts(fertility.measure_texts(made([prose, russian, noise]), path)).collect()
    assert [row["kept"] for row in sorted(rows)] == [True, True, False]
    for doc_id in (None, 7):
        docs = made([prose, russian, noise]).withColumn("doc_id", F.lit(doc_id).cast("long"))
        assert {row["text"] for row in fertility.drop_rejected(docs, path).collect()} == {prose, russian}
