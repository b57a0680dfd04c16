"""How far the sources of a language differ in their words, by hash-consed segment trees.

The kept terms of a language are the leaves of a segment tree, and every source has one tree of
counts over them.  Equal subtrees are one node, whichever sources they belong to; the empty subtree
is node 0.  Two trees are walked at once from their roots.  A pair of nodes that comes up again is
only counted, so equal pairs of subtrees are walked, and equal pairs of counts priced, once.  Terms are
dealt out in blocks, each with its own trees, and the blocks' sums are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.shingles import text_slices
from tickloom.llm.skew import attach
from tickloom.llm.words import numbered_words, summed
from tickloom.session import ensure_checkpoint_dir

UNIT = 1_000_000_000
_BETWEEN = np.array([b < 128 and not (65 <= b <= 90 or 97 <= b <= 122) for b in range(256)])
_SLICE_BYTES = 1 << 23
# About so many counts, of one term in one source each, make a block.
_BLOCK_COUNTS = 200_000


def shares(counts: np.ndarray, words: np.ndarray | int, terms: int) -> np.ndarray:
    """``1 + floor(UNIT * (count + 1) / (words + terms))``, exact for up to 9e15 words."""
    whole = np.asarray(words, np.int64) + terms
    rest, share = counts.astype(np.int64) + 1, np.zeros(len(counts), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def _price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Forest:
    """Segment trees of several sources over the same leaves, with shared nodes."""

    def __init__(self, source: np.ndarray, leaf: np.ndarray, count: np.ndarray, sources: int, leaves: int):
        """Build from all counts above 0, sorted by source and leaf."""
        self.height = max(leaves - 1, 0).bit_length()
        self.counts, node = np.unique(np.append(0, count), return_inverse=True)
        place, node = source.astype(np.int64) << self.height | leaf, node[1:]
        self.halves: list[tuple[np.ndarray, np.ndarray]] = []
        for _ in range(self.height):
            above = place >> 1
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1])) if len(above) else np.zeros(0, np.int64)
            own = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(above))))
            left, right = np.zeros(len(first), np.int64), np.zeros(len(first), np.int64)
            odd = (place & 1).astype(bool)
            left[own[~odd]], right[own[odd]] = node[~odd], node[odd]
            pairs, node = np.unique(np.append(0, left << 32 | right), return_inverse=True)
            node, place = node[1:], above[first]
            self.halves.append((pairs >> 32, pairs & 0xFFFFFFFF))
        self.roots = np.zeros(sources, np.int64)
        self.roots[place] = node

    def count_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Walk the tree of ``one`` with each of ``others``: other, both counts, how many leaves have them."""
        other = np.arange(len(others))
        here, there, times = np.full(len(others), self.roots[one]), self.roots[others], np.ones(len(others), np.int64)
        for left, right in reversed(self.halves):
            other, times = np.tile(other, 2), np.tile(times, 2)
            here, there = np.concatenate([left[here], right[here]]), np.concatenate([left[there], right[there]])
            # Number the nodes met, so that the three parts of a key fit into 64 bits.
            mine, here = np.unique(here, return_inverse=True)
            theirs, there = np.unique(there, return_inverse=True)
            key, times = summed((other * len(mine) + here) * len(theirs) + there, times)
            here, there = mine[key // len(theirs) % len(mine)], theirs[key % len(theirs)]
            other = key // len(theirs) // len(mine)
        return other, self.counts[here], self.counts[there], times


def _block(terms: pa.Table, groups: pa.Table, best: int) -> pa.Table:
    """Sums of one block's terms for every pair of sources, and each source's best terms."""
    names, words = groups["source"].combine_chunks(), groups["words"].to_numpy()
    kept = int(groups["terms"][0].as_py())
    sizes = pc.list_value_length(terms["sources"]).to_numpy().astype(np.int64)
    total = terms["total"].to_numpy()
    # Terms that are alike in frequency are neighbours, as their subtrees often are equal.
    by_total = np.lexsort((sizes, total))
    leaf_of = np.empty(len(by_total), np.int64)
    leaf_of[by_total] = np.arange(len(by_total))
    term = np.repeat(np.arange(len(sizes)), sizes)
    source = pc.index_in(pc.list_flatten(terms["sources"].combine_chunks()), value_set=names).to_numpy(zero_copy_only=False).astype(np.int64)
    count = pc.list_flatten(terms["counts"].combine_chunks()).to_numpy(zero_copy_only=False)
    order = np.lexsort((leaf_of[term], source))
    term, source, count = term[order], source[order], count[order]
    forest = Forest(source, leaf_of[term], count, len(names), len(sizes))
    found: list[tuple[str, np.ndarray, pa.Array, np.ndarray]] = []
    for one in range(len(names) - 1):
        others = np.arange(one + 1, len(names))
        away, toward = np.zeros(len(others), np.int64), np.zeros(len(others), np.int64)
        if len(sizes):
            other, here, there, times = forest.count_pairs(one, others)
            # The tree may have more leaves than there are terms; those count nothing on either side.
            spare = (here == 0) & (there == 0)
            times = times - np.where(spare, (1 << forest.height) - len(sizes), 0)
            p, q = shares(here, int(words[one]), kept), shares(there, words[others[other]], kept)
            np.add.at(away, other, _price(p, q) * times)
            np.add.at(toward, other, _price(q, p) * times)
        found.append(("pair", np.full(len(others), one), names.take(pa.array(others)), away))
        found.append(("pair", others, pa.repeat(names[one], len(others)), toward))
    if len(sizes):
        # Equal counts in a source and in its language are priced once.
        _, rank = np.unique(np.stack([source, count, total[term]]), axis=1, return_inverse=True)
        first = np.unique(rank, return_index=True)[1]
        p = shares(count[first], words[source[first]], kept)
        q = shares(total[term[first]], int(words.sum()), kept)
        value = np.where(p > q, _price(p, q), -1)[rank.ravel()]
        text = terms["term"].combine_chunks()
        place = np.empty(len(text), np.int64)
        place[pc.sort_indices(text).to_numpy()] = np.arange(len(text))
        order = np.lexsort((place[term], -value, source))
        nth = np.arange(len(order)) - np.searchsorted(source[order], source[order])
        order = order[(nth < best) & (value[order] >= 0)]
        found.append(("term", source[order], text.take(pa.array(term[order])), value[order]))
    lang = groups["lang"][0]
    rows = [pa.RecordBatch.from_arrays([pa.repeat(lang, len(s)), names.take(pa.array(s)), pa.repeat(part, len(s)), item, pa.array(v, pa.int64())],
                                       ["lang", "source", "part", "item", "value"]) for part, s, item, v in found]
    return pa.Table.from_batches(rows, pa.schema([*[(c, pa.string()) for c in ("lang", "source", "part", "item")], ("value", pa.int64())]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term: the documents that have it, and its count in every source, for a run of texts."""
    for batch in batches:
        for lang in batch.column(0).unique().to_pylist():
            own = batch.filter(pc.equal(batch.column(0), lang))
            group = own.column(1).dictionary_encode()
            for row, offsets, data in text_slices(own.column(2), _SLICE_BYTES):
                words, starts, names = numbered_words(offsets, data, _BETWEEN)
                if not len(words):
                    continue
                doc = np.searchsorted(offsets, starts, "right") - 1
                seen = np.unique(words * len(offsets) + doc)
                docs = np.bincount(seen // len(offsets), minlength=len(names))
                source, n = group.indices.to_numpy()[row + doc], len(group.dictionary)
                key, counts = summed(words * n + source, np.ones(len(words), np.int64))
                cuts = pa.array(np.searchsorted(key, np.arange(len(names) + 1) * n), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(names)), names, pa.array(docs, pa.int64()),
                     pa.ListArray.from_arrays(cuts, group.dictionary.take(pa.array(key % n))), pa.ListArray.from_arrays(cuts, pa.array(counts))],
                    ["lang", "term", "docs", "sources", "counts"])


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 3) -> DataFrame:
    """Terms that at least ``least_docs`` documents of a language have: lang, term, total, sources, counts.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z lower-cased.  Nulls count
    as empty.  ``sources`` lists each source that has the term once, ``counts`` its occurrences there.
    """
    empty = F.lit("")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    found = texts.mapInArrow(_counted, "lang string, term string, docs long, sources array<string>, counts array<long>").repartition("lang", "term")
    # The first source of each row brings the row's documents along, so that they count once.
    single = found.select("lang", "term", "docs", F.posexplode(F.arrays_zip("sources", "counts")).alias("nth", "one"))
    per_source = single.groupBy("lang", "term", F.col("one.sources").alias("source")).agg(
        F.sum("one.counts").alias("count"), F.sum(F.expr("if(nth = 0, docs, 0)")).alias("docs"))
    return (per_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("all"))
            .where(F.col("docs") >= least_docs).select("lang", "term", "total", F.col("all.source").alias("sources"), F.col("all.count").alias("counts")))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", least_docs: int = 3,
                      best_terms: int = 200) -> DataFrame:
    """Compare every source of a language with the others, and with the language as a whole.

    A term's share in a group is ``p = 1 + floor(1e9 * (count + 1) / (words + terms))``, where words
    and terms are those that ``term_counts`` keeps for the language.  Against a share q elsewhere it
    weighs ``floor((p - q)^2 / q)``.  Returns lang, source, part, item, value, rank:

    * ``pair``: item is another source, value the sum over all kept terms (0 without any);
    * ``term``: item is a term that the source uses more than its language does, the ``best_terms``
      with the highest values.

    Ranks count from 1 per source and part, by falling value, then by item.  Sources without a kept
    term are compared like any other; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    terms = term_counts(docs, text_col, lang_col, source_col, least_docs).checkpoint()
    empty = F.lit("")
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), empty).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"))]).distinct()
    words = terms.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", F.col("sources").alias("source")).agg(F.sum("counts").alias("words"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.size("sources")).alias("entries"))
    blocks = F.ceil(F.coalesce("entries", F.lit(0)) / _BLOCK_COUNTS).cast("int")
    langs = groups.select("lang").distinct().join(sizes, "lang", "left").select("lang", F.coalesce("terms", F.lit(0)).alias("terms"), F.greatest(F.lit(1), blocks).alias("blocks")).checkpoint()
    dealt = attach(terms, langs, "lang", "terms").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "total", "sources", "counts")
    facts = (groups.join(words, ["lang", "source"], "left").join(langs, "lang")
             .select("lang", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "source", F.coalesce("words", F.lit(0)).alias("words"), "terms"))
    priced = dealt.groupBy("lang", "block").cogroup(facts.groupBy("lang", "block")).applyInArrow(
        lambda terms_, own: _block(terms_, own, best_terms),
        "lang string, source string, part string, item string, value long")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    summed_up = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return summed_up.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= best_terms))
