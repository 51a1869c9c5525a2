"""Quality scores learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: with the share of good texts known, the loss on bad texts follows from
the losses on unlabelled and on good ones. That estimate is kept from falling below zero, where it would
reward overfitting (the non-negative risk estimator). The share is estimated from the unlabelled texts, so
no bad text has to be labelled. The classifier is a small network on plain figures of a text, trained in numpy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.fertility import repeated_lines, repeated_words
from stocktake.llm.language_id import fold
from stocktake.llm.words import IS_SPACE, word_hashes
from stocktake.sources.tables import read_table

#: Labelled good texts that training reads at most.
TRAIN_ROWS = 6000

#: All unlabelled texts are summed up in at most 2 ** CELL_BITS cells of similar figures.
CELL_BITS = 14

HIDDEN = 16

#: Scores from here on count as good.
THRESHOLD = 0.3

_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)


def figures(data: bytes) -> np.ndarray:
    """What the classifier sees of a UTF-8 text; zeros for an empty one."""
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256).astype(float)
    words = word_hashes(data)
    if not len(words):
        return np.zeros(16)
    size, n = len(data), len(words)
    letters = counts[_UPPER].sum() + counts[_LOWER].sum() + counts[192:].sum()
    signs = counts[33:127].sum() - counts[_UPPER].sum() - counts[_LOWER].sum() - counts[_DIGIT].sum()
    _, uses = np.unique(words, return_counts=True)
    return np.array([
        np.log1p(n), (size - counts[IS_SPACE].sum()) / n / 10, letters / size, counts[_UPPER].sum() / max(1, letters),
        counts[_DIGIT].sum() / size, signs / n, counts[[46, 44]].sum() / n, counts[33] / n, counts[124] / n,
        counts[192:].sum() / size, counts[10] / n, len(uses) / n, uses.max() / n, repeated_words(words) / n,
        repeated_lines(data) / (1 + counts[10]), np.count_nonzero(words[1:] == words[:-1]) / n])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Classifier:
    """One hidden layer over standardised figures."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512,
                 rate: float = 0.01, seed: int = 0, counts: np.ndarray | None = None):
        """``counts`` says how many texts each row of ``unlabelled`` stands for; one if not given."""
        share = np.ones(len(unlabelled)) if counts is None else counts
        share = share / share.sum()
        self.mean = share @ unlabelled
        self.scale = np.sqrt(share @ (unlabelled - self.mean)**2) + 1e-3
        draw = np.random.default_rng(seed)
        self.weights = [draw.normal(0, 0.3, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, 0.3, HIDDEN),
                        np.zeros(1)]
        first, second = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for step in range(1, steps + 1):
            rows = np.concatenate([good[draw.integers(0, len(good), batch)],
                                   unlabelled[draw.choice(len(unlabelled), batch, p=share)]])
            grads = self._gradients(rows, batch, prior)
            now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for weight, grad, m, v in zip(self.weights, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.001 * (grad * grad - v)
                weight -= now * (m / (np.sqrt(v) + 1e-8) + 0.001 * weight)

    def _hidden(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = np.clip((rows - self.mean) / self.scale, -8, 8)
        return scaled, np.tanh(scaled @ self.weights[0] + self.weights[1])

    def _gradients(self, rows: np.ndarray, n_good: int, prior: float) -> list[np.ndarray]:
        """Gradients of the non-negative risk under logistic loss; the first ``n_good`` rows are good."""
        scaled, hidden = self._hidden(rows)
        margin = hidden @ self.weights[2] + self.weights[3]
        good, other = margin[:n_good], margin[n_good:]
        bad_risk = np.logaddexp(0, other).mean() - prior * np.logaddexp(0, good).mean()
        as_bad = np.concatenate([-prior * sigmoid(good) / n_good, sigmoid(other) / len(other)])
        as_good = np.concatenate([prior * (sigmoid(good) - 1) / n_good, np.zeros(len(other))])
        # Below zero the estimate overfits: step back on it alone.
        slope = as_good + as_bad if bad_risk >= 0 else -as_bad
        inner = slope[:, None] * self.weights[2] * (1 - hidden**2)
        return [scaled.T @ inner, inner.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of being good, from 0 to 1."""
        return sigmoid(self._hidden(rows)[1] @ self.weights[2] + self.weights[3])


def sample_figures(docs: DataFrame, ids: DataFrame, rows: int = TRAIN_ROWS) -> np.ndarray:
    """Figures of the ``rows`` documents of ``ids`` that come first by a hash of doc_id."""
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", F.col("text").cast("binary"))

    def measure(batches):
        for batch in batches:
            values = [figures(text or b"").tolist() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values, pa.list_(pa.float64()))],
                                             ["doc_id", "figures"])

    kept = sorted(tuple(row) for row in found.mapInArrow(measure, "doc_id long, figures array<double>").collect())
    return np.array([values for _, values in kept])


def summed_figures(docs: DataFrame, good: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean figures and number of texts of each cell, over all ``docs``, and how many rows of ``good`` it holds.

    Random planes through the ``good`` figures part the cells, so a cell holds texts that look alike.
    """
    mean, scale = good.mean(axis=0), good.std(axis=0) + 1e-3
    planes = np.random.default_rng(1).normal(size=(good.shape[1], CELL_BITS))

    def cell_of(rows: np.ndarray) -> np.ndarray:
        return ((np.clip((rows - mean) / scale, -8, 8) @ planes) > 0) @ (1 << np.arange(CELL_BITS))

    def add_up(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for text in batch["text"].to_pylist():
                row = figures(text or b"")
                cell = int(cell_of(row))
                sums[cell] = sums.get(cell, 0) + np.append(row, 1.0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
            ["cell", "sums"])

    width = good.shape[1] + 1
    cells = docs.select(F.col("text").cast("binary")).mapInArrow(add_up, "cell int, sums array<double>")
    total = cells.groupBy("cell").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(width))).alias("sums"))
    found = total.orderBy("cell").collect()
    rows = np.array([row["sums"] for row in found])
    held = np.bincount(cell_of(good), minlength=2**CELL_BITS)[[row["cell"] for row in found]]
    return rows[:, :-1] / rows[:, -1:], rows[:, -1], held


def estimated_prior(scores: np.ndarray, counts: np.ndarray, good: np.ndarray) -> float:
    """The share of good texts among unlabelled ones, from the ``scores`` of cells and the texts of both in them.

    Above any score, unlabelled texts are at least as frequent as the good ones among them. So the share is
    at most the ratio of the two frequencies, and comes close to it where hardly any bad text scores as high.
    Ratios count from where half of the good texts score higher, since few texts tell little.
    """
    order = np.argsort(-scores, kind="stable")
    above, held = (np.cumsum(part[order]) / part.sum() for part in (counts, good))
    return float(np.clip((above[held >= 0.5] / held[held >= 0.5]).min(), 0.01, 0.99))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Learn from good texts and all ``docs``; None without either.

    ``labels`` has doc_id and quality (1: good); other labels are not used.
    """
    good = sample_figures(docs, labels.where("quality = 1 AND doc_id IS NOT NULL"))
    if not len(good):
        return None
    unlabelled, counts, held = summed_figures(docs, good)
    first = Classifier(good, unlabelled, 0.5, counts=counts)
    prior = estimated_prior(first.score(unlabelled), counts, held)
    return Classifier(good, unlabelled, prior, counts=counts)


def score_documents(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """Per row: doc_id and score of its whole text. Null counts as empty; without a classifier all score 0.5."""
    def score(batches):
        for batch in batches:
            rows = [figures(text or b"") for text in batch["text"].to_pylist()]
            scores = classifier.score(np.array(rows)) if rows and classifier else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, score double")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, learned from four of five folds; the other is marked held out."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    learned = fold("doc_id", 5) != 0
    scored = score_documents(docs, fit(docs.where(learned), labels.where(learned)))
    return scored.withColumn("held_out", fold("doc_id", 5) == 0).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
