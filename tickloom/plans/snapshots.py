"""Wide snapshot jobs: validate, reshape, ingest, export and compare with vendor bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.calendar import ny_date, utc_date
from tickloom.plans.common import CURRENT_BARS_SQL, load_current_bars, write_by_day
from tickloom.session import table_path_for, use_utc
from tickloom.sources import wide_csv

INGEST_COLUMNS = ["file_name", "symbol", "bar_ts", "open", "high", "low", "close", "volume"]
READ_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume", "file_name"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "wide_lines")


def validate_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot file with its line count; valid files have at least four lines."""
    return wide_csv.validate(wide_csv.clean_lines(_lines(spark, tables_dir)))


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line and symbol of each valid snapshot file (repeats and all-missing rows kept)."""
    return wide_csv.wide_to_long(_lines(spark, tables_dir))


def snapshot_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (file, symbol, bar_ts) of the valid snapshot files."""
    return wide_csv.per_file_bars(wide_csv.wide_to_long(_lines(spark, tables_dir)))


def wide_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate snapshot files, quarantine invalid ones with their line counts, reshape the
    valid ones to long bars and write them partitioned by trading day.  A rerun over the
    same files rewrites the same rows, adding none."""
    lines = _lines(spark, tables_dir)
    checks = wide_csv.validate(wide_csv.clean_lines(lines))
    checks.where(~F.col("ok")).write.mode("overwrite").parquet(
        table_path_for(spark, tables_dir, "snapshot_quarantine"))
    bars = wide_csv.per_file_bars(wide_csv.wide_to_long(lines)).withColumn("day", ny_date("bar_ts"))
    path = table_path_for(spark, tables_dir, "snapshot_bars")
    write_by_day(bars, path)
    return spark.read.parquet(path).select(*INGEST_COLUMNS)


def read_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long bars from all valid snapshot files; for each (symbol, bar_ts) the file with the
    greatest name wins."""
    return wide_csv.latest_file_bars(snapshot_bars(spark, tables_dir)).select(*READ_COLUMNS)


def write_wide_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export current bars as one wide CSV per UTC date (three header lines, metric-major,
    symbols ascending, times ascending) and return the files read back as long bars."""
    bars = load_current_bars(spark, tables_dir).withColumn("day", utc_date("bar_ts"))
    path = table_path_for(spark, tables_dir, "wide_export")
    wide_csv.write_daily_files(bars, path)
    back = wide_csv.wide_to_long(wide_csv.read_wide_files(spark, path))
    return back.select(utc_date("bar_ts").alias("day"), "symbol", "bar_ts",
                       "open", "high", "low", "close", "volume")


def union_bar_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor downloads and snapshot bars stacked into one table, duplicates kept."""
    use_utc(spark)
    history = read_table(spark, tables_dir, "bar_history").withColumn("source", F.lit("history"))
    snaps = snapshot_bars(spark, tables_dir).withColumn("source", F.lit("snapshot"))
    cols = ["source", "file_name", "symbol", "bar_ts", "open", "high", "low", "close", "volume", "fetched_ts"]
    return history.unionByName(snaps, allowMissingColumns=True).select(*cols)


def snapshot_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot bars matched to current vendor bars, with the close difference and whether
    all five values agree (equal, or both missing)."""
    snap = read_wide_csv(spark, tables_dir).alias("s")
    cur = load_current_bars(spark, tables_dir).alias("c")
    joined = snap.join(cur, ["symbol", "bar_ts"])
    same = F.lit(True)
    for m in ("open", "high", "low", "close", "volume"):
        same = same & F.col(f"s.{m}").eqNullSafe(F.col(f"c.{m}"))
    return joined.select("symbol", "bar_ts", F.col("s.close").alias("snapshot_close"),
                         F.col("c.close").alias("current_close"),
                         (F.col("s.close") - F.col("c.close")).alias("close_diff"), same.alias("same"))


# ---------------------------------------------------------------- reference SQL

WIDE_LINES_SQL = """
wl AS (SELECT file_name, line_no, regexp_replace(text, chr(13) || '$', '') AS t FROM wide_lines),
okf AS (SELECT file_name FROM wl GROUP BY file_name HAVING count(*) >= 4),
hdr AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN string_split(t, ',') END) AS m,
         max(CASE WHEN line_no = 2 THEN string_split(t, ',') END) AS s
  FROM wl WHERE line_no IN (1, 2) AND file_name IN (SELECT file_name FROM okf) GROUP BY file_name),
cols AS (
  SELECT file_name, unnest(generate_series(2, len(s))) AS j, unnest(m[2:]) AS metric, unnest(s[2:]) AS symbol
  FROM hdr),
dat AS (
  SELECT file_name, line_no, string_split(t, ',') AS c FROM wl
  WHERE line_no >= 4 AND file_name IN (SELECT file_name FROM okf)),
w2l AS (
  SELECT d.file_name, d.line_no, k.symbol, try_strptime(d.c[1], '%Y-%m-%d %H:%M:%S%z') AS bar_ts,
         max(CASE WHEN lower(trim(k.metric)) = 'open' THEN TRY_CAST(nullif(d.c[k.j], '') AS DOUBLE) END) AS "open",
         max(CASE WHEN lower(trim(k.metric)) = 'high' THEN TRY_CAST(nullif(d.c[k.j], '') AS DOUBLE) END) AS high,
         max(CASE WHEN lower(trim(k.metric)) = 'low' THEN TRY_CAST(nullif(d.c[k.j], '') AS DOUBLE) END) AS low,
         max(CASE WHEN lower(trim(k.metric)) = 'close' THEN TRY_CAST(nullif(d.c[k.j], '') AS DOUBLE) END) AS "close",
         max(CASE WHEN lower(trim(k.metric)) = 'volume' THEN TRY_CAST(TRY_CAST(nullif(d.c[k.j], '') AS DOUBLE) AS BIGINT) END) AS volume
  FROM dat d JOIN cols k ON d.file_name = k.file_name AND k.symbol <> ''
  GROUP BY d.file_name, d.line_no, k.symbol, d.c[1]),
pfb AS (
  SELECT file_name, symbol, bar_ts, "open", high, low, "close", volume
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name, symbol, bar_ts ORDER BY line_no DESC) AS rn FROM w2l)
  WHERE rn = 1),
snap AS (
  SELECT symbol, bar_ts, "open", high, low, "close", volume, file_name
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY file_name DESC) AS rn FROM pfb)
  WHERE rn = 1)"""

VALIDATE_WIDE_CSV_SQL = """SELECT file_name, count(*)::BIGINT AS n_lines, count(*) >= 4 AS ok
FROM wide_lines GROUP BY file_name"""

WIDE_TO_LONG_SQL = f"WITH {WIDE_LINES_SQL} SELECT * FROM w2l"

WIDE_SNAPSHOT_INGEST_SQL = f"WITH {WIDE_LINES_SQL} SELECT * FROM pfb"

READ_WIDE_CSV_SQL = f"WITH {WIDE_LINES_SQL} SELECT * FROM snap"

UNION_BAR_BATCHES_SQL = f"""WITH {WIDE_LINES_SQL}
SELECT 'history' AS source, NULL::VARCHAR AS file_name, symbol, bar_ts, "open", high, low, "close", volume, fetched_ts
FROM bar_history
UNION ALL
SELECT 'snapshot', file_name, symbol, bar_ts, "open", high, low, "close", volume, NULL::TIMESTAMPTZ FROM pfb"""

SNAPSHOT_HISTORY_CHECK_SQL = f"""WITH {WIDE_LINES_SQL}, {CURRENT_BARS_SQL}
SELECT s.symbol, s.bar_ts, s."close" AS snapshot_close, c."close" AS current_close,
       s."close" - c."close" AS close_diff,
       (s."open" IS NOT DISTINCT FROM c."open") AND (s.high IS NOT DISTINCT FROM c.high)
       AND (s.low IS NOT DISTINCT FROM c.low) AND (s."close" IS NOT DISTINCT FROM c."close")
       AND (s.volume IS NOT DISTINCT FROM c.volume) AS same
FROM snap s JOIN cur c ON s.symbol = c.symbol AND s.bar_ts = c.bar_ts"""

# The daily files hold, for every bar time of a UTC date, a cell group per symbol
# of that date; read back, a symbol without a bar at that time is an all-empty row.
WRITE_WIDE_CSV_SQL = f"""WITH {CURRENT_BARS_SQL},
d AS (SELECT *, (bar_ts AT TIME ZONE 'UTC')::DATE AS day FROM cur),
syms AS (SELECT DISTINCT day, symbol FROM d),
times AS (SELECT DISTINCT day, bar_ts FROM d)
SELECT s.day, s.symbol, t.bar_ts, c."open", c.high, c.low, c."close", c.volume
FROM syms s JOIN times t ON s.day = t.day
LEFT JOIN d c ON c.symbol = s.symbol AND c.bar_ts = t.bar_ts"""
