"""Removal of repeated line runs, by prefix doubling over the documents' line sequences.

Every line with a word in it is a symbol, and every symbol's position begins a suffix.  Level k names
the first ``2 ** k`` lines of each suffix; a name of the next level joins two names of this one.  The
levels give the shortest run of enough words that begins, or ends, at any line, and its name.  A
longer repeated run is an interval of such runs.  Runs of one name are grouped over all documents:
the first keeps its lines and the others lose them.  All steps are DataFrame expressions, and only
the names of runs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.skew import attach

LEAST_WORDS = 50
_DOC = ["id", "version"]
# The SQL parser takes one of the two backslashes.
_WORD = r"[^\\x20\\x09-\\x0D]+"


def _shortest_runs(rows: DataFrame, symbols: str, least_words: int, seed: int) -> DataFrame:
    """Add ``runs``: for each symbol the shortest run from it on that has ``least_words`` words.

    ``symbols`` is an array of line, words and a name of two hashes.  A run holds the line at either
    end and its own name, which depends on its lines and ``seed`` alone.
    """
    levels = [symbols]
    for k in range((least_words - 1).bit_length() - 1):
        now, after = levels[-1], f"get({levels[-1]}, i + {1 << k})"
        levels.append(f"level_{k + 1}")
        rows = rows.withColumn(levels[-1], F.expr(
            f"transform({now}, (x, i) -> struct(x.words + {after}.words as words, "
            f"xxhash64(x.one, {after}.one) as one, xxhash64(x.two, {after}.two) as two))"))
    run = F.expr(f"transform({symbols}, (x, i) -> struct(x.line as line, i as at, 0L as words, {seed}L as one, {seed}L as two))")
    rows = rows.withColumn("runs", run)
    for k, level in reversed(list(enumerate(levels))):
        block = f"get({level}, r.at)"
        rows = rows.withColumn("runs", F.expr(
            f"transform(runs, r -> if(coalesce(r.words + {block}.words < {least_words}, false), struct(r.line as line, "
            f"r.at + {1 << k} as at, r.words + {block}.words as words, xxhash64(r.one, {block}.one) as one, "
            f"xxhash64(r.two, {block}.two) as two), r))"))
    last = f"get({symbols}, r.at)"
    ended = F.expr(f"transform(filter(runs, r -> {last} is not null and r.words + {last}.words >= {least_words}), r -> struct("
                   f"least(r.line, {last}.line) as start, greatest(r.line, {last}.line) as end, "
                   f"struct(xxhash64(r.one, {last}.one) as one, xxhash64(r.two, {last}.two) as two) as key))")
    return rows.withColumn("runs", ended).drop(*levels[1:])


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of line runs of at least ``least_words`` words: id, version, start, end.

    ``version`` is a hash of the text, ``start`` and ``end`` are line numbers from 0, both
    included; the runs of a document neither overlap nor touch.  Lines without a word are passed
    over.  The copy in the document of the smallest id, and there the topmost, is not listed, nor are
    runs that overlap it.
    """
    symbol = F.expr(f"filter(transform(split(text, '\\n', -1), (x, i) -> struct(i as line, cast(regexp_count(x, '{_WORD}') as bigint) as words, "
                    "xxhash64(x) as one, xxhash64(1, x) as two)), x -> x.words > 0)")
    lines = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    lines = lines.select(*_DOC, symbol.alias("down")).withColumn("up", F.reverse("down"))
    lines = _shortest_runs(lines, "down", least_words, 0).withColumnRenamed("runs", "from_here")
    lines = _shortest_runs(lines, "up", least_words, 1)
    runs = lines.select(*_DOC, F.inline(F.concat("from_here", "runs"))).withColumn("place", F.struct(*_DOC, "start", "end")).checkpoint()
    groups = runs.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1").checkpoint()
    later = attach(runs, groups, "key", "copies").where(
        "place > first and not (struct(id, version) <=> struct(first.id, first.version) and start <= first.end)").select(*_DOC, "start", "end")
    earlier = Window.partitionBy(*_DOC).orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("apart", F.when(F.col("start") <= reach + 1, 0).otherwise(1))
            .withColumn("stretch", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_DOC, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows and columns of ``docs``, without the later copies of repeated line runs.

    Adds ``lines_removed``, or replaces it.  A text that only repeats others becomes empty; a null text stays
    null.  Rows that repeat both id and text are treated alike.
    """
    docs = docs.drop("lines_removed")
    runs = (repeated_runs(docs, id_col, text_col, least_words).groupBy(*_DOC)
            .agg(F.collect_list(F.struct("start", "end")).alias("runs__"), F.sum(F.expr("end - start + 1")).alias("gone__")))
    joined = docs.join(runs, docs[id_col].eqNullSafe(runs["id"]) & (F.xxhash64(docs[text_col]) == runs["version"]), "left")
    kept = F.filter(F.split(docs[text_col], "\n", -1), lambda _, k: ~F.exists(F.col("runs__"), lambda r: k.between(r["start"], r["end"])))
    text = F.when(F.col("gone__").isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns],
                         F.coalesce("gone__", F.lit(0)).cast("long").alias("lines_removed"))
