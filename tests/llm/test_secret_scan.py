import re

import pytest

from stocktake.llm import secret_scan as scan

# Invented strings in the shape of credentials; none is a real one.
TEXTS = [
    None, "", "nothing here", "Password: hunter2hunter2 and TOKEN='abcdef'",
    "token=token:abcdefg api_key = \"Zz9/+=._-\"", "xAKIA" + "B" * 16 + " AKIA" + "C" * 15, "é😀 secret:  abcdefé",
    "0" * 23 + " " + "deadbeef" * 3 + "g" + "ab" * 13, "-----BEGIN RSA PRIVATE KEY-----\nabc", "apikey:abc123 " * 300,
    "ghp_" + "a1B2" * 9, "Kelvin toKen=abcdefgh paſſword=abcdefgh", "secret=" + "f" * 30,
]


def brute(text, rules=scan.RULES):
    spans = []
    for place, rule in enumerate(rules):
        pattern = re.compile(rule.pattern.replace("(?i)", ""), (re.I if "(?i)" in rule.pattern else 0) | re.A)
        for m in pattern.finditer(text or ""):
            if len(m[rule.group]) >= rule.least and (m[0].isascii() or "(?i)" not in rule.pattern):
                spans.append((m.start(), place, rule.kind, m.end()))
    return sorted(spans)


def test_spans_equal_a_plain_search(made, documents):
    for docs in (made(TEXTS), documents.select("doc_id", "text")):
        rows = scan.find_secrets(docs).collect()
        assert len(rows) == docs.count()
        for row in rows:
            assert [tuple(s) for s in row["spans"]] == brute(row["row"]["text"]), row["row"]["doc_id"]


@pytest.mark.parametrize("pattern, clauses", [
    ("abcd", {("abc", "bcd")}), ("ab?cd", {("abc", "bcd"), ("acd",)}), ("(foo|ba[rz])+x", {("foo",), ("bar",), ("baz",)}),
    ("[0-9a-f]{24,}", None), ("x?y", None), ("AKIA[A-Z]+", {("aki", "kia")})])
def test_queries_hold_the_mandatory_trigrams(pattern, clauses):
    query = scan.trigram_query(pattern)
    assert query == (None if clauses is None else {frozenset(c) for c in clauses})


def test_masked_texts_keep_everything_else(made):
    masked = scan.mask_secrets(made(TEXTS, kinds=["k"] * len(TEXTS), row=["r"] * len(TEXTS)))
    assert masked.columns == ["doc_id", "text", "kinds", "row"]
    texts = {row["doc_id"]: row["text"] for row in masked.collect()}
    assert texts[0] is None and texts[2] == TEXTS[2]
    assert texts[3] == "[secret] and [secret]'"
    assert texts[12] == "[secret]"
    assert all(not brute(text) for text in texts.values())


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, TEXTS[3]), (1, TEXTS[3]), (1, TEXTS[3]), (1, "x")], "doc_id long, text string")
    assert sorted(len(r["spans"]) for r in scan.find_secrets(docs).collect()) == [0, 2, 2, 2]
    assert scan.find_secrets(docs.limit(0)).count() == 0
