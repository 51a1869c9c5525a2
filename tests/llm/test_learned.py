import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktake.llm import language_id, pu_quality

WORDS = {"aa": "the and of that with from this which have been", "bb": "der und die nicht eine auch werden sich über"}


def sentences(lang, n, seed):
    draw = np.random.default_rng(seed)
    return [" ".join(draw.choice(WORDS[lang].split(), 30)) for _ in range(n)]


@pytest.fixture(scope="module")
def network():
    rows = {lang: np.concatenate([language_id.segments(t.encode()) for t in sentences(lang, 200, 1)]) for lang in WORDS}
    truth = np.repeat([0, 1], [len(part) for part in rows.values()])
    return language_id.train(list(rows), np.concatenate(list(rows.values())), truth, steps=60)


def test_gradients_equal_differences():
    network = language_id.ByteNetwork.start(["aa", "bb", "cc"])
    network.inputs, network.states, network.output, network.bias = [w.astype(np.float64) for w in network.weights()]
    rows, truth = language_id.segments("hello wörld, how are you?".encode() * 9), np.array([0, 1, 2, 0])
    rows = rows[:4]
    _, grads = network.gradients(rows, truth)
    for weight, grad in zip(network.weights(), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old = weight[at]
        losses = []
        for step in (1e-2, -1e-2):
            weight[at] = old + step
            losses.append(network.gradients(rows, truth)[0])
        weight[at] = old
        assert grad[at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=0.02)


def test_unseen_texts_of_any_length(network, made):
    texts = [None, "", "12 !?", "the", *sentences("aa", 20, 9), *sentences("bb", 20, 9), "über und " * 60_000]
    rows = sorted(language_id.predict(made(texts), network).collect())
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["aa"] * 21 + ["bb"] * 21
    assert all(0 <= row["score"] <= 1 for row in rows)
    long = rows[-1]["score"]
    alone = network.label(language_id.segments(texts[-1].encode()))[:, :, 1]
    assert long == pytest.approx(alone.ravel()[: len(texts[-1].encode())].mean(), abs=1e-3)


def test_languages_of_documents_held_out_of_training(spark, documents):
    learned = language_id.fold("doc_id", 4) != 2
    predicted = language_id.predict(documents.where(~learned), language_id.fit(documents.where(learned)))
    known = documents.where("lang IS NOT NULL AND length(text) > 100").select("doc_id", "lang")
    right = predicted.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    assert language_id.fit(documents.limit(0)) is None
    assert language_id.predict(documents.limit(5), None).where("lang_pred = 'und' AND score = 0").count() == 5


def test_scores_rank_held_out_documents(spark, documents, odd_dir):
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    learned = pu_quality.fold("doc_id", 5) != 0
    classifier = pu_quality.fit(documents.where(learned), labels.where(learned))
    scored = pu_quality.score_documents(documents.where(~learned), classifier)
    rows = scored.join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    good, bad = ([row["score"] for row in rows if row["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= score <= 1 for score in good + bad)


def test_without_good_texts_and_with_empty_ones(made, spark):
    docs = made([None, "", "some words"])
    labels = spark.createDataFrame([(0, 0)], "doc_id long, quality int")
    assert pu_quality.fit(docs, labels) is None
    assert {row["score"] for row in pu_quality.score_documents(docs, None).collect()} == {0.5}
    assert pu_quality.figures(b"").shape == pu_quality.figures(b"a b").shape


def test_good_labels_alone_are_enough(made, spark):
    """Bad texts are made up of a few repeated words; none is labelled."""
    draw = np.random.default_rng(3)
    good = [" ".join(f"w{k}" for k in draw.integers(0, 5000, draw.integers(30, 90))) for _ in range(600)]
    bad = [" ".join(draw.choice(["BUY!", "now!!", "$$$"], draw.integers(30, 90))) for _ in range(300)]
    labels = spark.createDataFrame([(k, 1) for k in range(200)], "doc_id long, quality int")
    docs = made(good + bad)
    scores = [row["score"] for row in sorted(pu_quality.score_documents(docs, pu_quality.fit(docs, labels)).collect())]
    assert np.mean(scores[200:600]) > 0.9 and np.mean(scores[600:]) < 0.1


def test_share_of_good_texts_follows_from_the_mixture():
    draw = np.random.default_rng(5)
    for share in (0.3, 0.8):
        mixed = np.where(draw.random(20_000) < share, draw.normal(1, 0.4, 20_000), draw.normal(-1, 0.4, 20_000))
        edges = np.linspace(-4, 4, 200)
        good = np.histogram(draw.normal(1, 0.4, 5000), edges)[0]
        prior = pu_quality.estimated_prior(edges[1:], np.histogram(mixed, edges)[0], good)
        assert abs(prior - share) < 0.05


def test_bad_texts_are_told_from_unlabelled_ones():
    draw = np.random.default_rng(2)
    good, bad = draw.normal(1, 0.5, (2000, 3)), draw.normal(-1, 0.5, (500, 3))
    classifier = pu_quality.Classifier(good[:1000], np.concatenate([good[1000:], bad]), prior=2 / 3)
    assert classifier.score(good).mean() > 0.9 and classifier.score(bad).mean() < 0.15
