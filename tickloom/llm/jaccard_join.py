"""Near-duplicate documents: a join on the Jaccard similarity of word shingle sets.

Documents with equal sets form one class.  PartEnum signatures bring together classes that may
be similar; small parity sketches tell most of those that are not.  What stays connected is a
cell, whose texts are compared exactly, in blocks of bounded size.

A sketch holds, for each of ``_SLOTS`` slots, whether a set has an odd number of features there, so
two sets differ in at least as many features as their sketches differ in slots.  Sets of 256
features and more are sketched by a sample of their features, drawn by hash.  The margin left for
the sample makes the odds of missing a similar pair smaller than 1 in 10 ** 12.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import components
from tickloom.llm.partenum import bands, signatures
from tickloom.llm.shingles import mix, shingle_sets
from tickloom.llm.skew import attach
from tickloom.operators.prefilter import possible

_SLOTS = 512
_SKETCHED_SETS = 2048
_BUCKET_ROWS = 4096
_NAMED_ROWS = 1 << 20
_BLOCK_FEATURES = 4_000_000
_EDGES = "a long, b long"


def _classes_of(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(features + np.uint64(7)))])
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    return mix(sums[cuts[1:]] - sums[cuts[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _levels(sizes: np.ndarray) -> np.ndarray:
    """How often each set's features are halved for its sketch, to leave fewer than 256."""
    return np.maximum(np.frexp(sizes)[1] - 8, 0)


def _sketches(features: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """Two sketches for each set, at its own level and the next, the one of an even level first.

    Similar sets are at most one level apart, so they have a sketch of the same level.
    """
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    for first in range(0, len(sizes), _SKETCHED_SETS):
        some = sizes[first:first + _SKETCHED_SETS]
        own = features[cuts[first]:cuts[first + len(some)]]
        owner = np.repeat(np.arange(len(some)), some)
        slot = (own & np.uint64(_SLOTS - 1)).astype(np.int64)
        odd = np.zeros(len(some) * 2 * _SLOTS, np.int64)
        for level in (_levels(some)[owner], _levels(some)[owner] + 1):
            drawn = own >> (64 - level).astype(np.uint64) == 0
            odd += np.bincount(((owner * 2 + level % 2) * _SLOTS + slot)[drawn], minlength=len(odd))
        packed = np.packbits((odd & 1).astype(np.uint8)).tobytes()
        yield from (packed[k:k + _SLOTS // 4] for k in range(0, len(packed), _SLOTS // 4))


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, features, sizes in shingle_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes), pa.array(_classes_of(features, sizes)),
                     pa.array(_sketches(features, sizes), pa.binary())],
                    ["id", "size", "class", "sketch"])
    return run


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = bands(percent)
        for batch in batches:
            for _, features, sizes in shingle_sets(batch.column(0), width):
                signs, owner = signatures(features, sizes, percent, tops)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signs.view(np.int64)), pa.array(_classes_of(features, sizes)[owner])], ["sign", "class"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by sign and class, the distinct ones whose sign has several classes."""
    sign, cls, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), False
    for batch in batches:
        sign = np.concatenate([sign, batch.column(0).to_numpy()])
        cls = np.concatenate([cls, batch.column(1).to_numpy()])
        fresh = np.ones(len(sign), bool)
        fresh[1:] = (sign[1:] != sign[:-1]) | (cls[1:] != cls[:-1])
        sign, cls = sign[fresh], cls[fresh]
        if not len(sign):
            continue
        same = sign[1:] == sign[:-1]
        keep = np.concatenate([[waiting], same]) | np.concatenate([same, [False]])
        waiting = bool(same[-1]) if len(same) else waiting
        yield pa.RecordBatch.from_arrays([pa.array(sign[:-1][keep[:-1]]), pa.array(cls[:-1][keep[:-1]])], ["sign", "class"])
        sign, cls = sign[-1:], cls[-1:]
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(sign), pa.array(cls)], ["sign", "class"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``_shared``, with each sign replaced by a name for the classes that have it.

    Near copies share most of their signs, so the same few classes come back under many of them.
    Signs of more than ``_NAMED_ROWS`` classes keep their own name.
    """
    sign, cls, long = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in chain(_shared(batches), [None]):
        if batch is not None:
            sign = np.concatenate([sign, batch.column(0).to_numpy()])
            cls = np.concatenate([cls, batch.column(1).to_numpy()])
        if not len(sign):
            continue
        starts = np.concatenate([[0], np.flatnonzero(sign[1:] != sign[:-1]) + 1])
        sizes = np.diff(np.concatenate([starts, [len(sign)]]))
        name = mix(np.add.reduceat(mix(cls.view(np.uint64)), starts) + sizes.astype(np.uint64)).view(np.int64)
        if sign[0] == long:
            name[0] = long
        done = len(sign) if batch is None else int(starts[-1])
        if len(sign) - done > _NAMED_ROWS or sign[-1] == long:
            long, name[-1], done = sign[-1], sign[-1], len(sign)
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(name, sizes)[:done]), pa.array(cls[:done])], ["bucket", "class"])
        sign, cls = sign[done:], cls[done:]


def _runs(batches: Iterator[pa.RecordBatch], keys: int, most: int) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Cut rows sorted by their first ``keys`` columns into runs of equal keys.

    A run of more than ``most`` rows comes in pieces that overlap by one row, with True.
    """
    held, cut = None, False
    for batch in batches:
        if held is not None:
            batch = pa.concat_batches([held, batch])
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            value = batch.column(k).to_numpy()
            new[1:] |= value[1:] != value[:-1]
        starts = [0, *np.flatnonzero(new).tolist()]
        for a, b in zip(starts[:-1], starts[1:]):
            yield batch.slice(a, b - a), cut
            cut = False
        held = batch.slice(starts[-1])
        if held.num_rows > most:
            yield held, True
            held, cut = held.slice(held.num_rows - 1), True
    if held is not None:
        yield held, cut


def _forest(count: int, linked) -> list[tuple[int, int]]:
    """Edges from one member of each connected part to the others.

    ``linked(x, others)`` tells which of ``others`` are linked with x.
    """
    left, edges = np.arange(count), []
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            hit = linked(queue.pop(), left)
            found, left = left[hit], left[~hit]
            edges += [(root, x) for x in found]
            queue += found.tolist()
    return edges


def _plausible(percent: int):
    """Edges between classes of one bucket that the size and sketch bounds do not rule out.

    A bucket with more classes than are compared at once links them all, which only makes the cell
    larger: its texts are still compared exactly.
    """
    def near(sketch, size, level, x, others):
        both = size[others] + size[x]
        small = np.minimum(size[others], size[x])
        common = np.maximum(level[others], level[x])
        apart = np.bitwise_count(sketch[others, common % 2] ^ sketch[x, common % 2]).sum(axis=1)
        drawn = (100 - percent) * both / (100 + percent) / 2.0 ** common
        most = drawn + np.where(common > 0, 10 * np.sqrt(drawn) + 10, 0)
        far = np.abs(level[others] - level[x]) > 1
        return ((apart <= most) | far) & (100 * small >= percent * (both - small))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for rows, part in _runs(batches, 1, _BUCKET_ROWS):
            cls, size = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            if part:
                a += cls[1:].tolist()
                b += cls[:-1].tolist()
            else:
                sketch = np.frombuffer(b"".join(rows.column(3).to_pylist()), np.uint64).reshape(len(cls), 2, -1)
                level = _levels(size)
                for x, y in _forest(len(cls), lambda x, others: near(sketch, size, level, x, others)):
                    a.append(int(cls[x]))
                    b.append(int(cls[y]))
            if len(a) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
    return run


def _similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Edges that connect the sets as all links between similar ones do.

    Sets are looked up by their features.  ``held`` counts, for each feature, the sets that are not
    connected yet, so a set that shares too little with those is passed over at once.
    """
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    held = np.bincount(number)
    left = np.ones(len(sets), bool)

    def lookup() -> tuple[np.ndarray, np.ndarray]:
        used = left[owner]
        order = np.argsort(number[used], kind="stable")
        return owner[used][order], np.concatenate([[0], np.cumsum(held)])

    def connect(x: int) -> None:
        left[x] = False
        held[number[start[x]:start[x] + size[x]]] -= 1

    (holders, cuts), stale, edges = lookup(), 0, []
    for root in range(len(sets)):
        if not left[root]:
            continue
        connect(root)
        queue = [root]
        while queue:
            x = queue.pop()
            stale += size[x]
            own = number[start[x]:start[x] + size[x]]
            own = own[held[own] > 0]
            if 100 * len(own) < percent * size[x]:
                continue
            if 2 * stale > len(holders):
                (holders, cuts), stale = lookup(), 0
            count = cuts[own + 1] - cuts[own]
            place = np.repeat(cuts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            both = np.bincount(holders[place], minlength=len(sets))
            for y in np.flatnonzero(left & (100 * both >= percent * (size + size[x] - both))).tolist():
                connect(y)
                edges.append((root, y))
                queue.append(y)
    return edges


def _compare(width: int, percent: int):
    """Edges between classes of one block whose shingle sets really are similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in _runs(batches, 3, 1 << 60):
            names, sets = [], []
            wanted = set(rows.column(3).to_pylist())
            for _, features, sizes in shingle_sets(rows.column(4), width):
                cuts = np.concatenate([[0], np.cumsum(sizes)])
                for name, a, b in zip(_classes_of(features, sizes).tolist(), cuts[:-1], cuts[1:]):
                    if name in wanted:
                        wanted.remove(name)
                        names.append(name)
                        sets.append(features[a:b])
            if len(sets) < 2:
                continue
            edges = _similar(sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array([names[x] for x, _ in edges], pa.int64()),
                                              pa.array([names[y] for _, y in edges], pa.int64())], ["a", "b"])
    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct shingles of ``width`` words (runs of anything but ASCII
    white space, A-Z lower-cased).  Returns one row per document: the id, ``n_shingles`` and
    ``component_id``, the smallest id that it reaches over links.  A document without words, or
    with a null text, is linked with nothing.  Rows that repeat both id and text count as one
    document; a null id is never a ``component_id`` where another id is linked with it.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    every = (source.mapInArrow(_describe(width), f"id {kind}, size long, class long, sketch binary")
             .distinct().checkpoint())
    classes = (every.where("size > 0").groupBy("class")
               .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"),
                    F.first("sketch").alias("sketch")).checkpoint())
    shared = (source.select("text").mapInArrow(_sign(width, percent), "sign long, class long")
              .repartition("sign").sortWithinPartitions("sign", "class")
              .mapInArrow(_buckets, "bucket long, class long").distinct())
    plausible = (shared.join(classes.select("class", "size", "sketch"), "class")
                 .select("bucket", "class", "size", "sketch")
                 .repartition("bucket").sortWithinPartitions("bucket", "class")
                 .mapInArrow(_plausible(percent), _EDGES))
    cells = (components(plausible).select(F.col("node").alias("class"), F.col("root").alias("cell"))
             .join(classes.select("class", "first_id", "size"), "class").checkpoint())
    blocks = cells.groupBy("cell").agg(F.ceil(F.sum("size") / _BLOCK_FEATURES).cast("int").alias("blocks"),
                                       F.count("*").alias("members"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (attach(cells, blocks, "cell", "members")
              .withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int")).withColumn("other", other)
              .select("class", "first_id", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    texts = possible(source, cells.withColumnRenamed("first_id", "id"), ["id"])
    linked = (texts.join(placed, texts["id"].eqNullSafe(placed["first_id"]))
              .select("cell", "i", "j", "class", "text")
              .repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j")
              .mapInArrow(_compare(width, percent), _EDGES))
    found = components(linked).select(F.col("node").alias("class"), "root")
    rooted = (classes.select("class", "first_id", "copies").join(found, "class", "left")
              .withColumn("root", F.coalesce("root", "class")).checkpoint())
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    named = attach(rooted.select("class", "root", "copies"), roots, "root", "members").select("class", "copies", "component_id")
    full = attach(every.where("size > 0").select("id", "size", "class"), named.checkpoint(), "class", "copies")
    return (full.select("id", "size", "component_id")
            .unionByName(every.where("size = 0").select("id", "size", F.col("id").alias("component_id")))
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id"))
