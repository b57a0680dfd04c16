"""Toxicity of texts: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its 3-, 4- and 5-character grams, hashed into a fixed number of features.  Each
feature is scaled by how much more often toxic texts of the sample hold it than clean ones, and a
logistic regression on the scaled features is fitted by gradient steps in numpy.  The sample holds at
most ``LABEL_TEXTS`` distinct texts of each label, so fitting costs the same for tables of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.shingles import text_slices

LABEL_TEXTS = 2000
_BITS = 18
_ORDERS = (3, 4, 5)
_SLICE_BYTES = 1 << 20
# A feature is used if its share of toxic texts and of clean ones differ by so many standard errors.
_LEAST_ERRORS = 4.0


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature of every character gram, and the number of the text that it is from."""
    # A code point begins at every byte that doesn't continue one.
    begins = (data & 0xC0) != 0x80
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[begins]
    value = points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    rows, owners = [], []
    for n in range(2, max(_ORDERS) + 1):
        value = value[:-1] * np.uint32(0x01000193) ^ points[n - 1:]
        if n in _ORDERS:
            inside = owner[:max(len(owner) - n + 1, 0)] == owner[n - 1:]
            rows.append(((value * np.uint32(0x9E3779B1 + 2 * n)) >> np.uint32(32 - _BITS))[inside])
            owners.append(owner[n - 1:][inside])
    return np.concatenate(rows).astype(np.int32), np.concatenate(owners)


def _distinct(rows: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's features once, in order of texts."""
    key = np.unique(owner.astype(np.int64) << _BITS | rows)
    return (key & ((1 << _BITS) - 1)).astype(np.int32), (key >> _BITS).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weight of every feature (log-count ratio times learnt weight), and the bias."""

    weights: np.ndarray
    bias: float

    def predict(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; a text without features gets the bias alone."""
        scores = [np.zeros(0)]
        for _, offsets, data in text_slices(column, _SLICE_BYTES):
            rows, owner = _grams(offsets, data)
            used = self.weights[rows] != 0
            rows, owner = _distinct(rows[used], owner[used])
            scores.append(np.bincount(owner, self.weights[rows], len(offsets) - 1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(scores), -500, 500)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1), _SLICE_BYTES):
            rows, owner = _distinct(*_grams(offsets, data))
            cuts = pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1), pa.ListArray.from_arrays(cuts, pa.array(rows))], ["toxic", "rows"])


def learn(toxic: np.ndarray, counts: np.ndarray, rows: np.ndarray, steps: int = 100, penalty: float = 1e-3) -> ToxicityModel:
    """Fit the weights: text k has the label ``toxic[k]`` and the next ``counts[k]`` of ``rows`` as features.

    Both labels weigh alike, however many texts they have.  Without texts of both labels every text
    gets one score, the smoothed share of toxic ones.
    """
    size, n_toxic, n_clean = 1 << _BITS, int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        return ToxicityModel(np.zeros(size), float(np.log((n_toxic + 1) / (n_clean + 1))))
    owner = np.repeat(np.arange(len(toxic)), counts)
    for_it, against = (np.bincount(rows[toxic[owner] == label], minlength=size) for label in (True, False))
    ratio = np.log((for_it + 1) / (for_it + 1).sum()) - np.log((against + 1) / (against + 1).sum())
    shares = [(for_it + 1) / (n_toxic + 2), (against + 1) / (n_clean + 2)]
    error = np.sqrt(sum(share * (1 - share) / (n + 2) for share, n in zip(shares, (n_toxic, n_clean))))
    ratio[np.abs(shares[0] - shares[1]) < _LEAST_ERRORS * error] = 0
    used = ratio[rows] != 0
    rows, owner = rows[used], owner[used]
    scale = ratio[rows]
    weigh = np.where(toxic, 0.5 / n_toxic, 0.5 / n_clean)
    weights, bias = np.zeros(size), 0.0
    squares, square = np.full(size, 1e-12), 1e-12
    for _ in range(steps):
        margin = np.bincount(owner, weights[rows] * scale, len(toxic)) + bias
        error = weigh * (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic)
        slope = np.bincount(rows, error[owner] * scale, size) + penalty * weights
        squares += slope ** 2
        square += error.sum() ** 2
        weights -= 0.05 * slope / np.sqrt(squares)
        bias -= 0.05 * error.sum() / np.sqrt(square)
    return ToxicityModel(weights * ratio, float(bias))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        label_texts: int = LABEL_TEXTS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks with 1 (toxic) or 0.

    Of each label the ``label_texts`` distinct texts with the smallest hashes are used; a label with
    fewer keeps all.  Null texts and labels are left out.  Only ids and hashes are joined with the
    labels; texts are read for the sample alone.
    """
    known = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("id is not null and toxic is not null")
    hashed = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("place"))
    distinct = hashed.join(known, "id").groupBy("toxic", "place").agg(F.min("id").alias("id"))
    nth = F.row_number().over(Window.partitionBy("toxic").orderBy("place"))
    picked = distinct.withColumn("nth", nth).where(F.col("nth") <= label_texts).select("id", "place", "toxic")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("place"), F.col(text_col).cast("string").alias("text"))
    sample = texts.join(F.broadcast(picked), ["id", "place"]).dropDuplicates(["toxic", "place"]).select("toxic", "text")
    found = sample.mapInArrow(_features, "toxic boolean, rows array<int>").toArrow()
    toxic = np.array(found["toxic"].to_pylist(), bool)
    counts, rows = (np.concatenate([np.zeros(0, np.int32), *parts]) for parts in (
        [np.diff(c.offsets.to_numpy()) for c in found["rows"].chunks], [c.flatten().to_numpy() for c in found["rows"].chunks]))
    return learn(toxic, counts, rows)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability that the whole text is toxic, to every row.

    A null text counts as empty and gets the score of a text without any telling feature.  A
    column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.predict(batch.column(at)), pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("toxicity")).schema)
