"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the mean of the embeddings of its byte 2-, 3- and 4-grams, hashed into a fixed number of
rows.  The model is trained by stochastic gradient descent on a sample of distinct labelled texts, at
most ``LANGUAGE_TEXTS`` of each language, so that rare languages are learnt from tables of any size.
Part of the sample is held back to calibrate the scores and the score below which a text is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.shingles import text_slices

UNKNOWN = "und"
LANGUAGE_TEXTS = 1000
_ROWS = 1 << 13
_WIDTH = 16
_SLICE_BYTES = 1 << 18
_BATCH_ROWS = 512
_LETTERS = np.array([97 <= b <= 122 for b in range(256)])
_SIGNS = np.array([b if b >= 97 and b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def _grams(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding row of every subword, and the number of the text that it is from."""
    signs = _SIGNS[data]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rows, owners = [], []
    value = signs
    for n in (2, 3, 4):
        value = value[:-1] << np.uint32(8) | signs[n - 1:]
        inside = owner[:max(len(owner) - n + 1, 0)] == owner[n - 1:]
        rows.append((((value ^ np.uint32(n * 0x9E3779B9 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)) >> np.uint32(19))[inside])
        owners.append(owner[:len(inside)][inside])
    return np.concatenate(rows).astype(np.int64), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Scores per subword and language (embeddings times output weights), and the calibration."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each text; ``und`` and 0 where it has no letter."""
        names, best = [], []
        for row, offsets, data in text_slices(column, _SLICE_BYTES):
            count = len(offsets) - 1
            rows, owner = _grams(offsets, data)
            total = np.maximum(np.bincount(owner, minlength=count), 1)
            logits = np.stack([np.bincount(owner, self.scores[rows, k], count) / total for k in range(len(self.languages))]
                              or [np.zeros(count)], axis=1)
            odds = _softmax((logits + self.bias) * self.sharpness)
            letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets]
            known = np.diff(letters) > 0
            for k in np.flatnonzero(~known):
                known[k] = any(map(str.isalpha, data[offsets[k]:offsets[k + 1]].tobytes().decode()))
            known &= bool(self.languages)
            top = odds.argmax(axis=1)
            names += [self.languages[t] if k else UNKNOWN for t, k in zip(top, known)]
            best.append(np.where(known, odds.max(axis=1), 0.0))
        return names, np.concatenate([*best, np.zeros(0)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_slices(batch.column(1), _SLICE_BYTES):
            rows, owner = _grams(offsets, data)
            key, count = np.unique(owner * _ROWS + rows, return_counts=True)
            cuts = np.searchsorted(key, np.arange(len(offsets)) * _ROWS)
            share = count / np.repeat(np.maximum(np.diff(np.concatenate([[0], np.cumsum(count)])[cuts]), 1), np.diff(cuts))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(offsets) - 1), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(key % _ROWS, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(share, pa.float32()))], ["lang", "rows", "shares"])


def sample(known: DataFrame, language_texts: int) -> DataFrame:
    """Distinct rows of ``known`` (lang, text), at most ``language_texts`` of each language.

    A language with no more distinct texts than that keeps all of them.  Of any other, those with
    the smallest hashes stay, up to a limit that is found by counting hashes on a logarithmic scale.
    """
    place = F.xxhash64("text").bitwiseAND(F.lit((1 << 63) - 1))
    hashed = known.withColumn("place", place).withColumn("level", F.floor(F.log2(F.col("place") + F.lit(1.0)) * 16).cast("int"))
    counts = hashed.select("lang", "level", "place").distinct().groupBy("lang", "level").count().collect()
    room: dict[str, int] = {}
    ends: dict[str, int] = {}
    for lang, level, count in sorted(counts):
        room[lang] = room.get(lang, language_texts) - count
        if room[lang] >= 0:
            ends[lang] = level
    limits = known.sparkSession.createDataFrame(list(ends.items()), "lang string, end int")
    picked = hashed.join(F.broadcast(limits), "lang").where("level <= end")
    return picked.dropDuplicates(["lang", "place"]).select("lang", "text")


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", language_texts: int = LANGUAGE_TEXTS,
        passes: int = 12, rate: float = 30.0) -> LanguageModel:
    """Train on distinct labelled texts, at most ``language_texts`` of each language.

    Rows with a null text or language are left out.  Without any labelled text the model knows no
    language and calls every text unknown.
    """
    known = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).where("lang is not null and text is not null")
    counted = sample(known, language_texts).mapInArrow(_count, "lang string, rows array<int>, shares array<float>").toArrow()
    langs = counted["lang"].to_pylist()
    rows, shares = (np.concatenate([np.zeros(0, kind), *(c.flatten().to_numpy() for c in counted[name].chunks)])
                    for name, kind in (("rows", np.int32), ("shares", np.float32)))
    cuts = np.concatenate([[0], *(np.diff(c.offsets.to_numpy()) for c in counted["rows"].chunks)]).astype(np.int64).cumsum()
    del counted
    order = sorted(range(len(langs)), key=lambda k: (langs[k], rows[cuts[k]:cuts[k + 1]].tobytes()))
    languages = sorted(set(langs))
    target = np.array([languages.index(langs[k]) for k in order], np.int64)
    rng = np.random.default_rng(0)
    shuffled = rng.permutation(len(order))
    # Every fifth text of each language is held back, so none is left without texts to learn from.
    nth = np.zeros(len(order), np.int64)
    for k in range(len(languages)):
        own = np.flatnonzero(target[shuffled] == k)
        nth[own] = np.arange(len(own))
    held, used = shuffled[nth % 5 == 4], shuffled[nth % 5 != 4]
    if not len(held):
        held = used.copy()
    if not len(used):
        return LanguageModel(languages, np.zeros((_ROWS, len(languages))), np.zeros(max(len(languages), 1)), 1.0, 0.0)

    def dense(part: np.ndarray) -> np.ndarray:
        out = np.zeros((len(part), _ROWS), np.float32)
        for k, at in enumerate(part):
            own = slice(cuts[order[at]], cuts[order[at] + 1])
            out[k, rows[own]] = shares[own]
        return out

    inner = rng.normal(0, 0.3, (_ROWS, _WIDTH)).astype(np.float32)
    outer = np.zeros((_WIDTH, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    for turn in range(passes):
        step = rate * (1 - turn / passes)
        rng.shuffle(used)
        for at in range(0, len(used), 32):
            part = used[at:at + 32]
            x = dense(part)
            hidden = x @ inner
            error = _softmax(hidden @ outer + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            change = error @ outer.T
            outer -= step / 10 * hidden.T @ error
            bias -= step / 100 * error.sum(axis=0)
            inner -= step * (x.T @ change)
    scores = inner @ outer
    logits = np.concatenate([dense(held[k:k + 256]) @ scores for k in range(0, len(held), 256)]) + bias
    own = np.arange(len(held))
    # One imagined miss keeps the scores below 1 where every held text is told right.
    share = (len(held) + 1) / (len(held) + 2)

    def loss(sharp: float) -> float:
        own_odds = np.clip(_softmax(logits * sharp)[own, target[held]], 1e-12, 1 - 1e-12)
        return -(share * np.log(own_odds) + (1 - share) * np.log(1 - own_odds)).mean()

    sharpness = min(2.0 ** np.arange(-6, 4.5, 0.5), key=loss)
    odds = _softmax(logits * sharpness)
    right = odds.argmax(axis=1) == target[held]
    least = 0.9 * float(odds.max(axis=1)[right].min()) if right.any() else 0.0
    return LanguageModel(languages, scores.astype(np.float64), bias.astype(np.float64), float(sharpness), least)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row.

    A text that is null or has no letter is ``und`` with score 0 and not accepted; a text that
    scores below every well-known calibration text is not accepted either.  Columns of ``docs``
    that already have these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_accepted")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _BATCH_ROWS) for whole in batches for k in range(0, whole.num_rows, _BATCH_ROWS)):
            names, best = model.predict(batch.column(at))
            accepted = [n != UNKNOWN and s >= model.least_score for n, s in zip(names, best)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(best, pa.float64()), pa.array(accepted, pa.bool_())],
                                             [*batch.schema.names, "lang_pred", "lang_score", "lang_accepted"])

    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), F.lit(True).alias("lang_accepted")).schema
    return docs.mapInArrow(run, schema)


def held_out(id_column: Column) -> Column:
    """One document in five, by a checksum of its id, is kept from training."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))
