"""Wide bar snapshot CSV files.

Layout of one file (one snapshot of several symbols' 15-minute bars)::

    Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume
    Ticker,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B
    Datetime,,,,,,,,,,
    2024-01-02 14:30:00+00:00,10.5,20.5,11,21,9.5,19.5,10,20,100,200.0

Line 1 names each column's metric (any case), line 2 its symbol, line 3 is a
label line, and every later line is one bar time with a value per column.  A
file with fewer than four lines is invalid.  Metric order and symbols are read
from each file's own headers, never assumed.

Reshaping is done without a shuffle of cells: each file's two header lines are
turned into one small row (column keys and symbols), joined to the file's data
lines, and every data line is expanded to one row per symbol with array
functions inside the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.formats import SNAPSHOT_TIME_FORMAT

METRICS = ("open", "high", "low", "close", "volume")
# Header order of the metric blocks in files this engine writes.
WRITE_METRIC_ORDER = ("Close", "High", "Low", "Open", "Volume")
MIN_LINES = 4
SNAPSHOT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"

LONG_COLUMNS = ["file_name", "line_no", "symbol", "bar_ts", *METRICS]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop the trailing carriage return of CRLF files."""
    return lines.withColumn("text", F.regexp_replace("text", "\r$", ""))


def validate(lines: DataFrame) -> DataFrame:
    """(file_name, n_lines, ok): a file needs three header lines plus data."""
    return (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
            .withColumn("ok", F.col("n_lines") >= MIN_LINES))


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file: its symbols in column order, each with the column of every metric."""
    cells = lines.where(F.col("line_no").isin(1, 2)).select(
        "file_name", "line_no", F.posexplode(F.split("text", ",")).alias("_at", "_cell"))
    columns = cells.where("_at > 0").groupBy("file_name", "_at").agg(
        F.max(F.when(F.col("line_no") == 1, F.lower(F.trim("_cell")))).alias("_metric"),
        F.max(F.when(F.col("line_no") == 2, F.col("_cell"))).alias("symbol"))
    symbols = columns.where("symbol <> ''").groupBy("file_name", "symbol").agg(
        F.min("_at").alias("_first"), *[F.min(F.when(F.col("_metric") == m, F.col("_at"))).alias(m) for m in METRICS])
    return symbols.groupBy("file_name").agg(
        F.sort_array(F.collect_list(F.struct("_first", "symbol", *METRICS))).alias("_syms"))


def _value(cells, at):
    raw = F.get(cells, at)
    return F.when(raw != "", raw).try_cast("double")


def wide_to_long(lines: DataFrame) -> DataFrame:
    """One row per data line (line_no >= 4) and symbol of each valid file, repeats
    and all-missing rows included: file_name, line_no, symbol, bar_ts, OHLCV."""
    lines = clean_lines(lines)
    valid = validate(lines).where("ok").select("file_name")
    good = lines.join(valid, "file_name", "left_semi")
    headers = _headers(good)
    data = (good.where(F.col("line_no") >= MIN_LINES)
            .select("file_name", "line_no", F.split("text", ",").alias("_cells"))
            .join(headers, "file_name"))
    rows = data.select(
        "file_name", "line_no",
        F.try_to_timestamp(F.get("_cells", 0), F.lit(SNAPSHOT_TIME_PATTERN)).alias("bar_ts"),
        F.explode(F.transform("_syms", lambda s: F.struct(
            s["symbol"].alias("symbol"), *[_value(F.col("_cells"), s[m]).alias(m) for m in METRICS],
        ))).alias("_r"))
    return rows.select(
        "file_name", "line_no", F.col("_r.symbol").alias("symbol"), "bar_ts",
        *[F.col(f"_r.{m}").alias(m) for m in METRICS[:4]],
        F.col("_r.volume").try_cast("long").alias("volume"))


def per_file_bars(long_rows: DataFrame) -> DataFrame:
    """One row per (file_name, symbol, bar_ts): a line repeated inside a file counts once
    (the later copy wins)."""
    order = F.col("line_no")
    keep = [*METRICS]
    agg = long_rows.groupBy("file_name", "symbol", "bar_ts").agg(
        *[F.max_by(m, order).alias(m) for m in keep])
    return agg.select("file_name", "symbol", "bar_ts", *METRICS)


def latest_file_bars(bars: DataFrame) -> DataFrame:
    """One row per (symbol, bar_ts) across files: the file with the greatest name wins."""
    order = F.col("file_name")
    agg = bars.groupBy("symbol", "bar_ts").agg(
        *[F.max_by(m, order).alias(m) for m in METRICS], F.max("file_name").alias("file_name"))
    return agg.select("symbol", "bar_ts", *METRICS, "file_name")


def render_daily_files(bars: DataFrame, day_col: str = "day") -> DataFrame:
    """Text lines of one wide file per day: ``(day, _order, value)``.

    Symbols of a day are that day's symbols in ascending order; each bar time
    of the day is one line, missing values are empty cells.  The per-day symbol
    list is one array per day (bounded by the number of listed symbols).
    """
    day_syms = bars.groupBy(day_col).agg(F.sort_array(F.collect_set("symbol")).alias("_syms"))
    header = day_syms.select(
        day_col,
        F.posexplode(F.array(
            F.concat_ws(",", F.lit("Price"), *[F.array_repeat(F.lit(m), F.size("_syms"))
                                               for m in WRITE_METRIC_ORDER]),
            F.concat_ws(",", F.lit("Ticker"), *[F.col("_syms")] * len(WRITE_METRIC_ORDER)),
            F.concat_ws(",", F.lit("Datetime"),
                        F.transform("_syms", lambda s: F.lit(",".join([""] * len(WRITE_METRIC_ORDER)))))
        )).alias("_order", "value"))
    header = header.select(day_col, F.col("_order").cast("long").alias("_order"), "value")

    # Every bar time gets a cell for each symbol of its day, so a line is one sorted list.
    grid = (bars.select(day_col, "bar_ts").distinct().join(day_syms, day_col)
            .select(day_col, "bar_ts", F.explode("_syms").alias("symbol")))
    cells = grid.join(bars.select(day_col, "bar_ts", "symbol", *METRICS), [day_col, "bar_ts", "symbol"], "left")
    joined = cells.groupBy(day_col, "bar_ts").agg(
        F.sort_array(F.collect_list(F.struct("symbol", *METRICS))).alias("_cells"))

    def block(metric):
        return F.transform("_cells", lambda c: F.coalesce(c[metric].cast("string"), F.lit("")))

    line = F.concat_ws(",", F.date_format("bar_ts", SNAPSHOT_TIME_FORMAT),
                       *[block(m.lower()) for m in WRITE_METRIC_ORDER])
    data = joined.select(day_col, (F.lit(3) + F.unix_micros("bar_ts")).alias("_order"), line.alias("value"))
    return header.unionByName(data)


def write_daily_files(bars: DataFrame, path: str, day_col: str = "day") -> None:
    """Write one CSV per day under ``path/day=YYYY-MM-DD/``: headers first, times ascending.

    Days are written in parallel (one task per day); a rerun overwrites.
    """
    lines = render_daily_files(bars, day_col)
    (lines.repartition(day_col).sortWithinPartitions(day_col, "_order")
     .select(day_col, "value")
     .write.mode("overwrite").partitionBy(day_col).text(path))


def read_wide_files(spark, path: str) -> DataFrame:
    """Lines of wide CSV files on disk as (file_name, line_no, text), read whole per file."""
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("_body")))
    body = F.regexp_replace("_body", "\n$", "")
    lines = raw.select("file_name", F.posexplode(F.split(body, "\n")).alias("_i", "text"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "text")
