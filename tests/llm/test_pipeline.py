import corpus_pipeline
from stocktake.llm.fertility import drop_rejected


def test_stages_keep_the_columns_and_pass_on_what_they_keep(spark, documents, odd_dir):
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd_dir).cache()
        assert kept.dtypes == docs.dtypes
        counts.append(kept.count())
        docs = kept
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 500
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_accept_empty_tables_and_other_columns(spark, documents, odd_dir):
    names = ["entry", "masked", "row", "kinds", "prefix", "grams", "kept", "script", "n_tokens", "spans", "label"]
    docs = documents.limit(30).selectExpr("*", *(f"'x' AS {name}" for name in names))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd_dir).count() == 0
        stage(spark, docs, odd_dir).collect()
    assert drop_rejected(docs).columns == docs.columns
