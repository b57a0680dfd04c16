"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

A text's fingerprint is the polynomial of its UTF-8 bytes modulo two primes.  The hash of a
joined text follows from its parts: ``H(xy) = H(x) + B ** len(x) * H(y)``, so a long text is
hashed as independent chunks and the chunk hashes are combined with shifted powers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.shingles import text_slices
from tickloom.llm.skew import attach

PRIMES = (2147483647, 2147483629)
_BASE = 1000003
_CHUNK = 4096
_PART_CHARS = 65536
_ROWS_PER_SALT = 64


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1) modulo prime, by doubling."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out[:count]


def polynomial_hashes(offsets: np.ndarray, data: np.ndarray, prime: int) -> np.ndarray:
    """The polynomial hash of every row of ``data`` (rows begin and end at ``offsets``)."""
    lengths = np.diff(offsets)
    chunks = -(-lengths // _CHUNK)
    row = np.repeat(np.arange(len(lengths)), chunks)
    number = np.arange(len(row)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
    out = np.zeros(len(lengths), np.int64)
    if not len(row):
        return out
    starts = offsets[:-1][row] + number * _CHUNK
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    terms = (data.astype(np.int64) + 1) * _powers(_BASE % prime, prime, _CHUNK)[place]
    hashes = np.add.reduceat(terms, starts) % prime
    shift = _powers(pow(_BASE, _CHUNK, prime), prime, int(number.max()) + 1)
    full = chunks > 0
    out[full] = np.add.reduceat(hashes * shift[number] % prime, (np.cumsum(chunks) - chunks)[full]) % prime
    return out


def combine(first: int, first_bytes: int, second: int, prime: int) -> int:
    """The hash of two joined pieces from the hashes of the pieces."""
    return (first + pow(_BASE, first_bytes, prime) * second) % prime


def _fingerprints(primes: tuple[int, int], with_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_slices(batch.column(1)):
                one, two = (polynomial_hashes(offsets, data, p) for p in primes)
                raw = data.tobytes()
                cuts = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
                columns = [batch.column(0).slice(row, len(cuts)), pa.array(one << 31 | two),
                           pa.array(np.diff(offsets))]
                if with_text:
                    columns.append(pa.array([raw[a:b].decode() for a, b in cuts], pa.string()))
                else:
                    columns.append(pa.array([hashlib.sha256(raw[a:b]).hexdigest() for a, b in cuts]))
                yield pa.RecordBatch.from_arrays(columns, ["id", "print", "bytes", "text" if with_text else "sha256"])
    return run


def _unequal(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (id, key) whose text differs from that of their group's ``keep_id``.

    Texts are compared part by part.  Each part of the kept text is repeated once for every
    ``_ROWS_PER_SALT`` members, so the members of a large group are compared in many tasks.
    """
    salts = F.ceil(F.col("group_size") / _ROWS_PER_SALT).cast("int")
    parts = (attach(texts, groups, "key", "group_size")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor(F.length("text") / _PART_CHARS).cast("int"))))
             .withColumn("text", F.expr(f"substring(text, part * {_PART_CHARS} + 1, {_PART_CHARS})")))
    kept = (parts.where(F.col("id").eqNullSafe(F.col("keep_id")))
            .select("key", "part", F.col("text").alias("kept_text"),
                    F.explode(F.sequence(F.lit(0), salts - 1)).alias("salt")))
    members = (parts.where(~F.col("id").eqNullSafe(F.col("keep_id")))
               .withColumn("salt", F.pmod(F.xxhash64("id"), salts).cast("int")))
    return (members.join(kept, ["key", "part", "salt"], "left")
            .where(~F.col("text").eqNullSafe(F.col("kept_text"))).select("id", "key").distinct())


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 primes: tuple[int, int] = PRIMES) -> DataFrame:
    """Group documents with the same text, A-Z and a-z being alike.

    Returns one row per document: the id, ``keep_id`` (the largest id of its group),
    ``group_size``, ``kept`` and the normalised text's ``text_sha256``.  A null text counts as
    empty.  Rows that repeat both id and text count as one document.  A null id is kept only
    where no other id has its text.  Texts that share a fingerprint by chance are told apart and
    grouped again among themselves.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    key = F.concat_ws(":", "print", "bytes").alias("key")
    left = (source.mapInArrow(_fingerprints(primes, False), f"id {kind}, print long, bytes long, sha256 string")
            .select("id", key, "sha256").distinct().checkpoint())
    texts = (source.mapInArrow(_fingerprints(primes, True), f"id {kind}, print long, bytes long, text string")
             .select("id", key, "text"))
    done = None
    while True:
        groups = left.groupBy("key").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        members = texts if done is None else texts.join(left.select("id", "key"), ["id", "key"], "left_semi")
        unequal = _unequal(members, groups.where("group_size > 1")).checkpoint()
        last = unequal.isEmpty()
        if not last:
            same = [left["id"].eqNullSafe(unequal["id"]), left["key"] == unequal["key"]]
            equal = left.join(unequal, same, "left_anti").checkpoint()
            groups = equal.groupBy("key").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        part = attach(left if last else equal, groups, "key", "group_size")
        done = part if done is None else done.unionByName(part)
        if last:
            return done.select(F.col("id").alias(id_col), "keep_id", "group_size",
                               F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                               F.col("sha256").alias("text_sha256"))
        left = left.join(unequal, same, "left_semi").checkpoint()
