"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded from its byte-class
bigrams and the variety of its character runs; a gated attention layer weighs
the passages, and the weighted sum is scored. Only whole documents have labels:
the attention learns from them which passages matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantwatch.llm.words import text_buffer

PASSAGE_BYTES = 512
PASSAGES_AT_ONCE = 2048
# Bounds of the training set: labelled documents, and bytes of text that one of them may have.
TRAINING_DOCUMENTS, TRAINING_BYTES = 2000, 32768
KEEP_SCORE = 0.3

# Byte classes: blanks, digits, capitals, small letters, bytes of other characters,
# and each ASCII punctuation mark by itself.
_CLASSES = np.zeros(256, np.int64)
_CLASSES[48:58], _CLASSES[65:91], _CLASSES[97:123], _CLASSES[128:] = 1, 2, 3, 4
_CLASSES[10], _CLASSES[32] = 5, 6
_MARKS = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]
_CLASSES[_MARKS] = np.arange(7, 7 + len(_MARKS))
_N_CLASSES = 7 + len(_MARKS)
_RUN_BUCKETS = 1024
FEATURES = _N_CLASSES**2 + 2


class Passages(NamedTuple):
    """Feature rows of all passages; those of document i are ``bounds[i]:bounds[i + 1]``."""

    features: np.ndarray
    bounds: np.ndarray


def _features(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode passages that lie end to end. None sees the bytes of its neighbours."""
    passage, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
    classes = _CLASSES[data]
    after = np.append(classes, 0)[1:]
    after[ends[sizes > 0] - 1] = 0
    pairs = np.bincount(passage * _N_CLASSES**2 + classes * _N_CLASSES + after,
                        minlength=len(sizes) * _N_CLASSES**2).reshape(-1, _N_CLASSES**2)
    # Variety: how many different four-byte runs there are for the passage's length.
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    n = len(data)
    runs = (padded[:n] | padded[1:n + 1] << 8 | padded[2:n + 2] << 16 | padded[3:n + 3] << 24)
    for left in (1, 2, 3):
        runs[ends[sizes >= left] - left] &= np.uint32((1 << 8 * left) - 1)
    runs = (runs * np.uint32(2654435761)) >> np.uint32(22)
    seen = np.zeros(len(sizes) * _RUN_BUCKETS, bool)
    seen[passage * _RUN_BUCKETS + runs] = True
    size = np.maximum(sizes, 1)[:, None]
    variety = seen.reshape(-1, _RUN_BUCKETS).sum(1)[:, None] / size
    return np.hstack([np.sqrt(pairs / size), 4 * variety, size / PASSAGE_BYTES]).astype(np.float32)


def encode_passages(texts: pa.Array, encode=lambda features: features) -> Passages:
    """Cut whole texts into passages and encode them; an empty text is one empty passage.

    ``encode`` is applied to some thousand feature rows at a time, which bounds the memory that a
    very long text takes.
    """
    data, offsets = text_buffer(texts)
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    starts = np.repeat(offsets[:-1], counts) + within * PASSAGE_BYTES
    sizes = np.minimum(np.repeat(offsets[1:], counts) - starts, PASSAGE_BYTES)
    blocks = []
    for at in range(0, len(sizes), PASSAGES_AT_ONCE):
        block = sizes[at:at + PASSAGES_AT_ONCE]
        blocks.append(encode(_features(data[starts[at]:starts[at] + block.sum()], block)))
    return Passages(np.concatenate(blocks), bounds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and document score, trained with Adam."""

    def __init__(self, features: int = FEATURES, hidden: int = 24, gates: int = 12, seed: int = 5):
        draw = np.random.default_rng(seed)

        def weights(*shape):
            return (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.weights = {"encode": weights(features, hidden), "shift": np.zeros(hidden, np.float32),
                        "signal": weights(hidden, gates), "gate": weights(hidden, gates),
                        "attend": weights(gates, 1), "score": weights(hidden, 1),
                        "prior": np.zeros(1, np.float32)}

    def _hidden(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights["encode"] + self.weights["shift"])

    def _forward(self, hidden: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, bounds[:-1]
        of = np.repeat(np.arange(len(starts)), np.diff(bounds))
        signal, gate = np.tanh(hidden @ w["signal"]), _sigmoid(hidden @ w["gate"])
        energy = (signal * gate @ w["attend"])[:, 0]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[of])
        attention = energy / np.add.reduceat(energy, starts)[of]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        return {"of": of, "hidden": hidden, "signal": signal, "gate": gate, "pooled": pooled,
                "attention": attention, "score": _sigmoid((pooled @ w["score"])[:, 0] + w["prior"])}

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Score of each text, from 0 to 1."""
        return self._forward(*encode_passages(texts, self._hidden))["score"] if len(texts) else np.empty(0)

    def _gradients(self, bags: Passages, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, run = self.weights, self._forward(self._hidden(bags.features), bags.bounds)
        of, hidden, attention = run["of"], run["hidden"], run["attention"]
        error = ((run["score"] - labels) / len(labels))[:, None]
        to_pooled = (error @ w["score"].T)[of]
        to_attention = (hidden * to_pooled).sum(1)
        mean = np.add.reduceat(attention * to_attention, bags.bounds[:-1])
        to_energy = (attention * (to_attention - mean[of]))[:, None]
        to_gated = to_energy @ w["attend"].T
        to_signal = to_gated * run["gate"] * (1 - run["signal"]**2)
        to_gate = to_gated * run["signal"] * run["gate"] * (1 - run["gate"])
        to_hidden = (attention[:, None] * to_pooled + to_signal @ w["signal"].T
                     + to_gate @ w["gate"].T) * (1 - hidden**2)
        return {"encode": bags.features.T @ to_hidden, "shift": to_hidden.sum(0),
                "signal": hidden.T @ to_signal, "gate": hidden.T @ to_gate,
                "attend": (run["signal"] * run["gate"]).T @ to_energy,
                "score": run["pooled"].T @ error, "prior": error.sum(0)}

    def fit(self, bags: Passages, labels: np.ndarray, steps: int = 1500, size: int = 64,
            rate: float = 0.005, seed: int = 7) -> AttentionModel:
        """Learn from document labels (0 or 1); returns the model itself."""
        draw, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(-(-steps * size // len(labels))):
            order = draw.permutation(len(labels))
            for at in range(0, len(order), size):
                chosen = order[at:at + size]
                rows = [np.arange(bags.bounds[i], bags.bounds[i + 1]) for i in chosen]
                part = Passages(bags.features[np.concatenate(rows)],
                                np.cumsum([0, *map(len, rows)]))
                step += 1
                for name, slope in self._gradients(part, labels[chosen]).items():
                    first[name] = 0.9 * first[name] + 0.1 * slope
                    second[name] = 0.999 * second[name] + 0.001 * slope**2
                    self.weights[name] = (self.weights[name] - rate * first[name] / (1 - 0.9**step)
                                          / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
                                          ).astype(np.float32)
        return self


def is_held_out() -> F.Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Train on labelled documents outside the held-out fifth.

    All passages of at most TRAINING_DOCUMENTS rows are collected, those whose doc_id and text hash
    lowest among texts of up to TRAINING_BYTES. Without any labelled document every score is 0.5.
    Contradicting labels of a doc_id all count.
    """
    known = (labels.select("doc_id", F.col("quality").cast("double").alias("_quality"))
             .filter(~is_held_out() & F.col("_quality").isNotNull() & F.col("doc_id").isNotNull())
             .orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(TRAINING_DOCUMENTS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = batch.slice(at, 100)
                features, bounds = encode_passages(rows.column(0))
                packed = [features[a:b].astype(np.float16).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), *rows.columns[1:]],
                                                 ["passages", "quality", "place"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
            .select("text", "_quality", F.xxhash64("doc_id", "text", "_quality").alias("place"))
            .mapInArrow(encode, "passages binary, quality double, place bigint")
            .orderBy("place").limit(TRAINING_DOCUMENTS).select("passages", "quality").toArrow())
    model = AttentionModel()
    if not rows.num_rows:
        model.weights["score"][:] = 0
        return model
    sizes = [len(row.as_buffer()) // (2 * FEATURES) for row in rows.column(0)]
    bags = Passages(np.empty((sum(sizes), FEATURES), np.float32), np.cumsum([0, *sizes]))
    for row, a, b in zip(rows.column(0), bags.bounds[:-1], bags.bounds[1:]):
        bags.features[a:b] = np.frombuffer(row.as_buffer(), np.float16).reshape(-1, FEATURES)
    return model.fit(bags, rows.column(1).to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Append ``quality_score`` (0 to 1) and drop nothing; every passage of every text counts.

    NULL counts as an empty text, whose score comes from its one empty passage.
    An existing column of that name is replaced.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model)  # about 100 KB
    docs = docs.drop("quality_score")
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = weights.value.predict(part.column(names.index("text")))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(scores.astype(float))], [*names, "quality_score"])

    schema = docs.select("*", F.lit(0.0).cast("double").alias("quality_score")).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(score, schema)


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels.quality``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", is_held_out().alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
