"""Collocations by the stripes pattern: phrases that occur more often than their parts suggest.

Every prefix keys a stripe, an associative counter of what follows it; the stripe of the empty prefix
counts the words themselves.  Tasks build the stripes of their texts, and merging them element by
element gives the counts of prefixes and extensions at once; the greatest extension of a phrase tells
whether a longer phrase stands for it.  A first pass keys stripes by single words.  A second pass keys
them by word pairs, and only follows pairs that are frequent: a phrase is never more frequent than a
pair inside it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.shingles import _BASE, _INVERSE, _powers, mix, text_slices
from tickloom.llm.skew import attach
from tickloom.llm.words import numbered_words, summed
from tickloom.session import ensure_checkpoint_dir

LONGEST = 4
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_BETWEEN = _BREAKS | np.isin(np.arange(256), [9, 32])
_SLICE_BYTES = 1 << 22
# Stripes are cut by a hash of the following word, so that a very frequent prefix has several parts.
# The empty prefix is followed by every word and has more.
_PARTS, _WORD_PARTS = 8, 1024
# Frequent pairs are remembered in a table of this many bits, whatever their number.  A full table
# only lets rare pairs through, whose phrases are then counted and dropped.
_PAIR_BITS = 26
_STRIPE = "lang string, prefix string, part int, following string, counts array<int>"


def _hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(words):
        return np.zeros(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[:offsets[-1]]
    bits = max(int(len(data)).bit_length(), 20)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(int(_BASE), bits)[:len(data)], out=sums[1:])
    return mix((sums[offsets[1:]] - sums[offsets[:-1]]) * _powers(int(_INVERSE), bits)[offsets[:-1]])


def _pair_bit(lang: str, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    seed = np.uint64(zlib.crc32(lang.encode()))
    return (mix(one * np.uint64(3) + two + seed) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _stripes(lang: str, prefixes: pa.Array, following: pa.Array, hashes: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Pack counted (prefix, following) keys into one row per prefix and part.

    What follows is one string of lines, as no word holds a line end.
    """
    prefix, follows = keys // len(following), keys % len(following)
    parts = np.where(pc.equal(prefixes, "").to_numpy(zero_copy_only=False), _WORD_PARTS, _PARTS)[prefix]
    group = prefix * _WORD_PARTS + (hashes[follows] % parts.astype(np.uint64)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    cuts = pa.array(np.append(first, len(group)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang, pa.string()), len(first)), prefixes.take(pa.array(group[first] // _WORD_PARTS)), pa.array(group[first] % _WORD_PARTS, pa.int32()),
         pc.binary_join(pa.ListArray.from_arrays(cuts, following.take(pa.array(follows[order]))), "\n"),
         pa.ListArray.from_arrays(cuts, pa.array(counts[order], pa.int32()))],
        ["lang", "prefix", "part", "following", "counts"])


def _after_words(lang: str, words: np.ndarray, joined: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    """Stripes keyed by one word or none; nothing after nothing counts all words."""
    names = pa.concat_arrays([pa.array([""]), names])
    words, size = words + 1, len(names)
    keys = np.concatenate([np.zeros(1, np.int64), words, (words[:-1] * size + words[1:])[joined]])
    weights = np.ones(len(keys), np.int64)
    weights[0] = len(words)
    return _stripes(lang, names, names, _hashes(names), *summed(keys, weights))


def _after_pairs(lang: str, words: np.ndarray, joined: np.ndarray, names: pa.Array, frequent: np.ndarray) -> pa.RecordBatch | None:
    """Stripes keyed by two words; what follows is one word, or two."""
    hashes = _hashes(names)
    bits = _pair_bit(lang, hashes[words[:-1]], hashes[words[1:]])
    good = joined & (frequent[bits >> 6] >> (bits & 63) & 1).astype(bool)
    three = np.flatnonzero(good[:-1] & good[1:])
    if not len(three):
        return None
    four = three[np.append(good, [False] * 2)[three + 2]]
    size = len(names) + 1
    pairs, pair = np.unique(words[three] * size + words[three + 1], return_inverse=True)
    ends = np.concatenate([(words[three + 2] + 1) * size, (words[four + 2] + 1) * size + words[np.minimum(four + 3, len(words) - 1)] + 1])
    tails, tail = np.unique(ends, return_inverse=True)
    head = np.concatenate([pair, pair[np.searchsorted(three, four)]])
    text = names.to_pylist()
    starts = pa.array([f"{text[p // size]} {text[p % size]}" for p in pairs.tolist()], pa.string())
    follow = pa.array([text[t // size - 1] + (f" {text[t % size - 1]}" if t % size else "") for t in tails.tolist()], pa.string())
    return _stripes(lang, starts, follow, hashes[tails // size - 1], *summed(head * len(tails) + tail, np.ones(len(head), np.int64)))


def _merged(docs: DataFrame, build: Callable[..., pa.RecordBatch | None], least: int) -> DataFrame:
    """Merge the stripes of all documents; the phrases counted ``least`` times or more stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                for _, offsets, data in text_slices(texts, _SLICE_BYTES):
                    words, starts, names = numbered_words(offsets, data, _BETWEEN)
                    if not len(words):
                        continue
                    edges = np.cumsum(_BREAKS[data], dtype=np.int32)[starts]
                    row = np.searchsorted(offsets, starts, "right")
                    made = build(lang, words, (edges[1:] == edges[:-1]) & (row[1:] == row[:-1]), names)
                    if made is not None:
                        yield made

    stripes = docs.mapInArrow(run, _STRIPE).repartition("lang", "prefix", "part")
    entries = stripes.select("lang", "prefix", "part", F.inline(F.arrays_zip(F.split("following", "\n").alias("following"), "counts")))
    counted = entries.groupBy("lang", "prefix", "part", "following").agg(F.sum("counts").alias("a")).where(F.col("a") >= least)
    phrase = F.when(F.col("prefix") == "", F.col("following")).otherwise(F.concat_ws(" ", "prefix", "following"))
    return counted.select("lang", phrase.alias("phrase"), "a").checkpoint()


def _frequent_pairs(pairs: DataFrame) -> np.ndarray:
    """The bit table of the two-word phrases in ``pairs``; its size is fixed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique().to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                one, two = (_hashes(own.column(k).cast(pa.string())) for k in (1, 2))
                bits = _pair_bit(lang, one, two)
                yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], ["place", "bits"])

    halves = F.split("phrase", " ")
    marks = pairs.select("lang", halves[0].alias("one"), halves[1].alias("two")).mapInArrow(run, "place long, bits long")
    found = marks.groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (_PAIR_BITS - 6), np.int64)
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur ``least`` times or more in a language, and words per language.

    Returns (lang, phrase, n_words, a) and (lang, n).  Words are lower-cased in A-Z and parted by
    blanks and tabs; no phrase reaches over any of ``.,;:!?`` or a line end.  Overlapping
    occurrences all count.  A null text has no words, a null language is ``und``.  Languages with
    fewer than ``least`` words are left out of the second table.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    short = _merged(texts, _after_words, least)
    n_words = F.size(F.split("phrase", " "))
    known = short.where("phrase <> ''").withColumn("n_words", n_words)
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(known.where("n_words = 2")))
    longer = _merged(texts, lambda *slice_: _after_pairs(*slice_, shared.value), least).withColumn("n_words", n_words)
    return (known.unionByName(longer).select("lang", "phrase", "n_words", "a"),
            short.where("phrase = ''").select("lang", F.col("a").alias("n")))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, covered_percent: int = 80,
                 best: int = 2000) -> DataFrame:
    """The ``best`` phrases of 2 to 4 words per language by how firmly their parts belong together.

    Cutting a phrase (``a`` occurrences) in two gives parts of ``l`` and ``r`` occurrences and the
    score ``floor(2000000 * a / (l + r))``; the cut with the lowest score counts, the first one on
    ties.  A phrase is left out if a longer one around it has ``covered_percent`` of its
    occurrences.  Returns lang, rank, phrase, a, l, r, n (all words of the language) and score; ties
    are ranked by ``a`` and then by the phrase's bytes.
    """
    phrases, totals = frequent_phrases(docs, text_col, lang_col, least)
    words = F.split("phrase", " ")

    def some(start: int | str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")

    inner = phrases.where("n_words > 2").select("lang", F.explode(F.array(some(1, "n_words - 1"), some(2, "n_words - 1"))).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = (phrases.where("n_words > 1").join(around, ["lang", "phrase"], "left")
             .where(F.col("longer").isNull() | (F.lit(100).cast("decimal(20,0)") * F.col("longer") < F.lit(covered_percent).cast("decimal(20,0)") * F.col("a"))))
    cuts = alone.select("lang", "phrase", "n_words", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", F.struct("lang", some(1, "cut").alias("phrase")).alias("first"),
        F.struct("lang", some("cut + 1", "n_words - cut").alias("phrase")).alias("rest")).checkpoint()
    counts = phrases.select(F.struct("lang", "phrase").alias("part"), F.col("a").alias("times"))
    left = attach(cuts, counts.select(F.col("part").alias("first"), F.col("times").alias("l")), "first", "l").checkpoint()
    both = attach(left, counts.select(F.col("part").alias("rest"), F.col("times").alias("r")), "rest", "r")
    scored = both.withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
    lowest = (scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
