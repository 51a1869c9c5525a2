from collections import defaultdict

from stocktake.llm import exact_dedup


def brute(rows):
    groups = defaultdict(set)
    fold = {c: c + 32 for c in range(65, 91)}
    for row in rows:
        groups[(row["text"] or "").translate(fold)].add(row["doc_id"])
    return {(i, max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def test_decisions_equal_a_plain_grouping(made, documents):
    long = "a" * 200
    texts = [None, "", "A", "a", "É", "é", long + "x", long + "y", long.upper() + "X", "b", "c"]
    for docs in (made(texts), documents):
        found = [tuple(row) for row in exact_dedup.copies(docs).collect()]
        assert len(found) == len(set(found)) and set(found) == brute(docs.select("doc_id", "text").collect())


def test_one_row_of_each_group_stays(made, spark):
    docs = made(["x", "X", "y", None, ""], kept=["a", "b", "c", "d", "e"], length=["1"] * 5)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {1, 2, 4}
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0
    no_ids = spark.createDataFrame([(None, "x"), (None, "z"), (3, "x")], "doc_id long, text string")
    assert exact_dedup.copies(no_ids).where("kept").count() == 2


def test_only_the_copy_goes_where_ids_are_missing_or_repeated(spark):
    rows = [(None, "x"), (None, "z"), (3, "x"), (1, "X"), (1, "y"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_copies(docs)
    assert {tuple(row) for row in kept.collect()} == {(None, "z"), (3, "x"), (1, "y"), (1, None)}
    found = exact_dedup.decisions(docs)
    assert found.count() == len(rows) and found.select("text_sha256").distinct().count() == 4
    assert {tuple(row)[1:4] for row in found.where("doc_id IS NULL").collect()} == {(3, 3, False), (None, 1, True)}
