"""Benchmark decontamination: find windows of test words inside training documents.

Everything runs as DataFrame expressions.  The benchmark's windows are hashed and broadcast (or
shuffled, when there are too many).  Of a document only every few words a short run is looked up:
a window of n words always holds one of these runs.  Each hit is then checked word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 10
# Benchmark windows up to this count are broadcast (some 30 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    low = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(low, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: ``span`` (words), ``gram`` and the sorted ``items``.

    An item of fewer words is one window; an item without words, or with a null text, has none.
    An item without an id still counts as a hit but is not listed.
    """
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")).where("size(w) > 0")
    return (items.withColumn("span", F.least(F.size("w"), F.lit(window)))
            .select("item", "span", "w", F.explode(F.expr("sequence(1, size(w) - span + 1)")).alias("at"))
            .select("item", "span", F.expr("array_join(slice(w, at, span), ' ')").alias("gram"))
            .groupBy("span", "gram").agg(F.collect_set("item").alias("items")))


def hits(docs: DataFrame, windows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every place where a window occurs: id, version (hash of the text), start, span, items."""
    windows = windows.checkpoint()
    spans = {row["span"]: row["n"] for row in windows.groupBy("span").agg(F.count("*").alias("n")).collect()}
    sized = F.broadcast if sum(spans.values()) <= BROADCAST_WINDOWS else (lambda frame: frame)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), words(F.col(text_col)).alias("w"))
    found = None
    for span in sorted(spans):
        run = (span + 1) // 2
        stride = span - run + 1
        own = windows.where(F.col("span") == span)
        runs = (own.select(F.explode(F.expr(f"transform(sequence(1, {stride}), k -> xxhash64(slice(split(gram, ' '), k, {run})))")).alias("run"))
                .distinct())
        near = (source.where(F.size("w") >= span)
                .select("id", "version", "w", F.posexplode(F.expr(
                    f"transform(sequence(0, size(w) - {run}, {stride}), k -> xxhash64(slice(w, k + 1, {run})))")).alias("k", "run"))
                .join(sized(runs), "run")
                .withColumn("first", F.greatest(F.col("k") * stride - (stride - 1), F.lit(0)))
                .select("id", "version", "first", F.expr(f"slice(w, first + 1, k * {stride} + {span} - first)").alias("w")))
        part = (near.where(F.size("w") >= span)
                .select("id", "version", "first", F.posexplode(F.expr(
                    f"transform(sequence(1, size(w) - {span} + 1), k -> array_join(slice(w, k, {span}), ' '))")).alias("k", "gram"))
                .join(sized(own), "gram")
                .select("id", "version", (F.col("first") + F.col("k")).alias("start"), "span", "items"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = source.where("false").select("id", "version", F.lit(0).alias("start"), F.lit(0).alias("span"),
                                             F.array(F.lit("")).alias("items"))
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any benchmark window) and ``items``.

    Returns one row per row of ``docs`` with the id, also for a null id or text.  ``items`` are
    the sorted ids, as text, of the items with an occurring window.  Rows that repeat an id are
    told apart by their texts.
    """
    found = hits(docs, benchmark_windows(benchmark, item_col, text_col, window), id_col, text_col).distinct().checkpoint()
    covered = (found.withColumn("done", F.expr(
        "max(start + span) over (partition by id, version order by start rows between unbounded preceding and 1 preceding)"))
        .withColumn("fresh", F.expr("greatest(0, start + span - greatest(start, coalesce(done, 0)))"))
        .groupBy("id", "version").agg(F.sum("fresh").alias("n_hit")))
    items = (found.select("id", "version", F.explode("items").alias("item")).groupBy("id", "version")
             .agg(F.array_sort(F.collect_set("item")).alias("items")))
    counted = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("v"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    for frame in (covered, items):
        counted = counted.join(frame, F.col("doc").eqNullSafe(frame["id"]) & (F.col("v") == frame["version"]), "left").drop("id", "version")
    return counted.select(F.col("doc").alias(id_col), F.col("v").alias("version"), "n_words",
                          F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def remove_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, unchanged and with all their columns."""
    found = hits(docs, benchmark_windows(benchmark, item_col, text_col, window), id_col, text_col)
    found = found.select("id", "version").distinct().checkpoint()
    return docs.join(found, docs[id_col].eqNullSafe(found["id"]) & (F.xxhash64(docs[text_col]) == found["version"]), "left_anti")


def remove_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The documents with every word of a benchmark window cut out of the text, and the characters before it."""
    found = (hits(docs, benchmark_windows(benchmark, item_col, text_col, window), id_col, text_col)
             .groupBy("id", "version").agg(F.collect_set(F.struct("start", "span")).alias("spans__")))
    joined = docs.join(found, docs[id_col].eqNullSafe(found["id"]) & (F.xxhash64(docs[text_col]) == found["version"]), "left")
    pieces = F.regexp_extract_all(docs[text_col], F.lit(_PIECE), F.lit(0))
    rest = F.regexp_replace(docs[text_col], f"(?s)^({_PIECE})*", "")
    clean = F.concat(F.array_join(F.filter(pieces, lambda piece, k: ~F.exists(
        F.col("spans__"), lambda s: (k >= s["start"]) & (k < s["start"] + s["span"]))), ""), rest)
    text = F.when(F.col("spans__").isNull(), docs[text_col]).otherwise(clean)
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
