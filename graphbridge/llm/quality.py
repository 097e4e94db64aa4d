"""A quality classifier for documents: a factorisation machine.

A document is described by its hashed words and by statistics of its structure
and size. The score is the logistic function of a linear part plus all pairwise
interactions of the features, whose weights are products of low-rank vectors. The
sum over pairs equals half of (sum of v x)^2 - sum of (v x)^2 in each dimension, so
scoring is linear in the number of features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD_BUCKETS = 1 << 14
STEPS = 8  # levels of each statistic, so that the model can bend along it
_WORD = re.compile(r"\S+")


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Structure and size of a text; each value lies between 0 and 1."""
    chars, n = max(len(text), 1), max(len(words), 1)
    letters = sum(map(str.isalpha, text))
    repeats = sum(map(str.__eq__, words, words[1:]))
    return [
        min(1.0, np.log2(1 + len(text)) / 20),
        min(1.0, np.log2(1 + text.count("\n")) / 12),
        min(1.0, chars / n / 20),
        letters / chars,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        distinct / n,
        repeats / n,
        min(1.0, sum(map(text.count, ".,;:?")) / n),
    ]


N_STATISTICS = len(statistics("", [], 0))
N_FEATURES = WORD_BUCKETS + N_STATISTICS * (STEPS + 1)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the features of one text; words share a total weight of 1."""
    words = text.split()
    distinct = set(words)
    hashed = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in distinct), np.int64, len(distinct)) % WORD_BUCKETS
    place = np.array(statistics(text, words, len(distinct))) * STEPS
    low = np.minimum(place.astype(np.int64), STEPS - 1)
    base = WORD_BUCKETS + np.arange(N_STATISTICS) * (STEPS + 1) + low
    share = place - low
    index = np.concatenate([hashed, base, base + 1])
    value = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), 1 - share, share])
    return index.astype(np.int32), value.astype(np.float32)


@dataclass
class FactorisationMachine:
    """Bias, linear weights and low-rank interaction vectors."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the sums of v x; `rows` holds where each document starts."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, rows, axis=0)
        squares = np.add.reduceat(scaled * scaled, rows, axis=0)
        return self.bias + np.add.reduceat(self.linear[index] * value, rows) + 0.5 * (sums * sums - squares).sum(1), sums

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance of label 1 for each text."""
        if not texts:
            return np.zeros(0)
        index, value, rows = stack([features(t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(self.raw(index, value, rows)[0].astype(np.float64), -30, 30)))


def stack(examples: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(i) for i, _ in examples])
    return np.concatenate([i for i, _ in examples]), np.concatenate([v for _, v in examples]), np.cumsum(sizes) - sizes


def train(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rank: int = 8, rounds: int = 12, batch: int = 64, rate: float = 0.05, decay: float = 1e-5
) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss; the order of the examples is drawn from a fixed seed."""
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES, np.float32), random.normal(0, 0.02, (N_FEATURES, rank)).astype(np.float32))
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model.bias = float(np.log(share / (1 - share)))
    seen_linear, seen_factors = np.full(N_FEATURES, 1e-3, np.float32), np.full((N_FEATURES, rank), 1e-3, np.float32)
    for _ in range(rounds):
        order = random.permutation(len(examples))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            index, value, rows = stack([examples[i] for i in chosen])
            raw, sums = model.raw(index, value, rows)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]) / len(chosen)
            each = np.repeat(np.arange(len(chosen)), np.diff(np.append(rows, len(index))))
            weight = (error[each] * value)[:, None]
            step = weight * (sums[each] - model.factors[index] * value[:, None])
            used, place = np.unique(index, return_inverse=True)
            linear = np.bincount(place, weight[:, 0], len(used)).astype(np.float32) + decay * model.linear[used]
            factors = np.zeros((len(used), rank), np.float32)
            np.add.at(factors, place, step)
            factors += decay * model.factors[used]
            seen_linear[used] += linear**2
            seen_factors[used] += factors**2
            model.linear[used] -= rate * linear / np.sqrt(seen_linear[used])
            model.factors[used] -= rate * factors / np.sqrt(seen_factors[used])
            model.bias -= rate * float(error.sum())
    return model


def fit(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 8_000, id_col: str = "doc_id", text_col: str = "text") -> FactorisationMachine:
    """Learn `label_col` (0 or 1) of `labels` from the texts of `docs` with the same id.

    At most `max_rows` labelled ids are used, chosen by a hash of the id, so the
    training set that reaches the driver is bounded however many labels there are.
    Null ids and labels teach nothing; an id with several labels counts with the
    greatest. Without any example the model scores every text 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(max_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py() or "") for t in batch.column(1)]
            packed = [pa.array([part[k].tobytes() for part in found], pa.binary()) for k in (0, 1)]
            yield pa.record_batch([batch.column(0), *packed], names=["label", "indices", "weights"])

    joined = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("_label", text_col)
    rows = joined.mapInArrow(describe, "label double, indices binary, weights binary").collect()
    rows.sort(key=lambda r: (bytes(r["indices"]), r["label"]))
    examples = [(np.frombuffer(r["indices"], np.int32), np.frombuffer(r["weights"], np.float32)) for r in rows]
    return train(examples, np.array([r["label"] for r in rows], np.float32))


def score_documents(docs: DataFrame, model: FactorisationMachine, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with the model's score of each whole text, between 0 and 1, in `score_col`.

    Null texts score as empty ones. All columns of `docs` are kept; one that is
    already named `score_col` is replaced. The model has a fixed size and is sent to
    every task once.
    """
    kept = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = kept.columns
    place = names.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: list[np.ndarray] = []
            for at in range(0, batch.num_rows, 64):
                scores.append(shared.value.score([t.as_py() or "" for t in batch.column(place)[at : at + 64]]))
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate([np.zeros(0), *scores]))], names=[*names, score_col])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())]))
