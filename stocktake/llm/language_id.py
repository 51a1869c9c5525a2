"""Language identification with a small bidirectional gated recurrent network over bytes.

Texts are cut into segments that the network reads in both directions. It gives every byte a
probability of each language; a document's probabilities are the mean over all its bytes. Training is
plain numpy: backpropagation through time with Adam.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.sources.tables import read_table

#: Bytes that the network reads at a stretch; units of each direction; segments that it reads at once.
SEGMENT, UNITS, READ_AT_ONCE = 64, 8, 4096

#: Documents per language that training reads at most, and segments per language drawn from them.
TRAIN_DOCUMENTS, TRAIN_SEGMENTS = 400, 3000

UNKNOWN = "und"


def segments(data: bytes) -> np.ndarray:
    """Rows of SEGMENT bytes; the last is filled up with zeros, which UTF-8 text does not hold otherwise."""
    padded = np.zeros(-(-len(data) // SEGMENT) * SEGMENT, dtype=np.uint8)
    padded[: len(data)] = np.frombuffer(data, dtype=np.uint8)
    return padded.reshape(-1, SEGMENT)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class ByteNetwork:
    """Weights of the two directions (d = 0 forward, 1 backward) and of the output layer.

    The state h moves towards a candidate c by an update gate z, both read from one product:
    ``[z, c] = tanh(inputs[d][byte] + h @ states[d])``, ``h += (1 + z) / 2 * (c - h)``.
    """

    languages: list[str]
    inputs: np.ndarray  # 2 x 256 x 2 UNITS
    states: np.ndarray  # 2 x UNITS x 2 UNITS
    output: np.ndarray  # 2 x UNITS x languages
    bias: np.ndarray  # languages

    @classmethod
    def start(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, normal(2, 256, 2 * UNITS), normal(2, UNITS, 2 * UNITS),
                   normal(2, UNITS, len(languages)), np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.output, self.bias]

    def read(self, rows: np.ndarray, direction: int) -> tuple[np.ndarray, np.ndarray]:
        """States before and after each byte (one more than bytes), and the activations [z, c]."""
        steps = rows.T if direction == 0 else rows.T[::-1]
        states = np.zeros((len(steps) + 1, len(rows), UNITS), dtype=np.float32)
        active = np.empty((len(steps), len(rows), 2 * UNITS), dtype=np.float32)
        table, weights = self.inputs[direction], self.states[direction]
        for t, column in enumerate(steps):
            now = np.tanh(table.take(column, axis=0) + states[t] @ weights, out=active[t])
            states[t + 1] = states[t] + (0.5 + 0.5 * now[:, :UNITS]) * (now[:, UNITS:] - states[t])
        return states, active

    def label(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of each language for every byte: rows x SEGMENT x languages."""
        forward, backward = self.read(rows, 0)[0][1:], self.read(rows, 1)[0][:0:-1]
        scores = forward @ self.output[0] + backward @ self.output[1] + self.bias
        return softmax(scores).transpose(1, 0, 2)

    def gradients(self, rows: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the bytes of ``rows``, and its gradients, back through all steps."""
        (forward, active_f), (backward, active_b) = self.read(rows, 0), self.read(rows, 1)
        ahead, behind = forward[1:], backward[:0:-1]
        chances = softmax(ahead @ self.output[0] + behind @ self.output[1] + self.bias)
        weight = (rows.T != 0).astype(np.float32)[:, :, None] / max(1, np.count_nonzero(rows))
        every = np.arange(len(rows))
        loss = -float((np.log(chances[:, every, truth] + 1e-9) * weight[:, :, 0]).sum())
        errors = chances.copy()
        errors[:, every, truth] -= 1
        errors *= weight
        grads = [np.zeros_like(w) for w in self.weights()]
        grads[3] += errors.sum(axis=(0, 1))
        for d, (states, active, seen) in enumerate(((forward, active_f, ahead), (backward, active_b, behind))):
            grads[2][d] = np.tensordot(seen, errors, axes=((0, 1), (0, 1)))
            above = errors @ self.output[d].T
            steps, above = (rows.T, above) if d == 0 else (rows.T[::-1], above[::-1])
            carried = np.zeros((len(rows), UNITS), dtype=np.float32)
            for t in range(len(steps) - 1, -1, -1):
                carried = carried + above[t]
                gate, candidate = active[t][:, :UNITS], active[t][:, UNITS:]
                share = 0.5 + 0.5 * gate
                inner = np.concatenate([carried * (candidate - states[t]) * 0.5, carried * share], axis=1)
                inner *= 1 - active[t] ** 2
                grads[1][d] += states[t].T @ inner
                np.add.at(grads[0][d], steps[t], inner)
                carried = carried * (1 - share) + inner @ self.states[d].T
        return loss, grads


def train(languages: list[str], rows: np.ndarray, truth: np.ndarray, steps: int = 500, batch: int = 192,
          rate: float = 0.02, seed: int = 0) -> ByteNetwork:
    """Fit a network to labelled segments with Adam and a falling rate."""
    network, draw = ByteNetwork.start(languages, seed), np.random.default_rng(seed)
    first = [np.zeros_like(w) for w in network.weights()]
    second = [np.zeros_like(w) for w in network.weights()]
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(rows), batch)
        _, grads = network.gradients(rows[chosen], truth[chosen])
        now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for weight, grad, m, v in zip(network.weights(), grads, first, second):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weight -= now * m / (np.sqrt(v) + 1e-8)
    return network


def training_segments(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Segments and languages of a bounded sample of labelled documents, the same on every run.

    For each language, the TRAIN_DOCUMENTS documents that come first by a hash of their id and
    language give up to TRAIN_SEGMENTS segments, drawn from their whole texts.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", "lang"), "doc_id")
    chosen = labelled.withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAIN_DOCUMENTS)
    chosen = chosen.select("doc_id", F.col("lang").alias("language"))
    each = TRAIN_SEGMENTS // 100
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "lang", "text")

    def cut(batches):
        for batch in batches:
            kept = []
            for doc_id, lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                rows = segments((text or "").encode())
                draw = np.random.default_rng(abs(doc_id or 0))
                kept += [(lang, rows[k].tobytes()) for k in draw.permutation(len(rows))[:each]]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in kept], pa.string()),
                                              pa.array([x[1] for x in kept], pa.binary())], ["lang", "segment"])

    rows = sorted(tuple(row) for row in found.mapInArrow(cut, "lang string, segment binary").collect() if row["lang"])
    languages = sorted({lang for lang, _ in rows})
    draw, parts, truth = np.random.default_rng(0), [], []
    for number, lang in enumerate(languages):
        own = [segment for name, segment in rows if name == lang]
        # As many of each language, so that frequent ones are not preferred.
        parts += [own[k] for k in draw.choice(len(own), TRAIN_SEGMENTS)]
        truth += [number] * TRAIN_SEGMENTS
    data = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, SEGMENT)
    return languages, data, np.array(truth, dtype=np.int64)


def predict(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per row: doc_id, lang_pred and score, the mean probability of that language over all bytes.

    A text that is null or has no letter is ``und`` with score 0, as is every text without a network.
    """
    def label(batches):
        for batch in batches:
            texts = [text if text and any(map(str.isalpha, text)) else "" for text in batch["text"].to_pylist()]
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if network is not None:
                data = [text.encode() for text in texts]
                counts = np.array([-(-len(x) // SEGMENT) for x in data])
                owner = np.repeat(np.arange(len(texts)), counts)
                sums = np.zeros((len(texts), len(network.languages)))
                done, waiting, size = 0, [], 0
                for k, text in enumerate(data):
                    for at in range(0, len(text), SEGMENT * READ_AT_ONCE):
                        waiting.append(segments(text[at:at + SEGMENT * READ_AT_ONCE]))
                        size += len(waiting[-1])
                        if size >= READ_AT_ONCE:
                            done, waiting, size = add(waiting, owner, sums, done), [], 0
                if waiting:
                    add(waiting, owner, sums, done)
                for k in np.flatnonzero(counts):
                    best = int(sums[k].argmax())
                    names[k], scores[k] = network.languages[best], min(1.0, sums[k][best] / len(data[k]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    def add(waiting: list[np.ndarray], owner: np.ndarray, sums: np.ndarray, done: int) -> int:
        rows = np.concatenate(waiting)
        for at in range(0, len(rows), READ_AT_ONCE):
            part = rows[at:at + READ_AT_ONCE]
            np.add.at(sums, owner[done + at:done + at + len(part)], (network.label(part) * (part != 0)[:, :, None]).sum(axis=1))
        return done + len(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def fit(docs: DataFrame) -> ByteNetwork | None:
    """A network for the languages of the labelled ``docs``, or None if there are none."""
    languages, rows, truth = training_segments(docs)
    return train(languages, rows, truth) if languages else None


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents, learned from three of four folds; the other is marked held out."""
    docs = read_table(spark, base_dir, "documents")
    network = fit(docs.where(fold("doc_id", 4) != 2))
    return predict(docs, network).withColumn("held_out", fold("doc_id", 4) == 2)
