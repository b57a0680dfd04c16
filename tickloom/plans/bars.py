"""Bar jobs: the current vendor bar table, bar-time reports and source checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.calendar import is_session_bar_start, ny_date
from tickloom.operators.bars import latest_bar_time as latest_bar_time_op
from tickloom.operators.filters import lookback_filter as lookback_filter_op
from tickloom.plans.common import (
    CURRENT_BARS_SQL,
    TICK_BARS_SQL,
    VALID_PRINTS_SQL,
    load_current_bars,
    load_tick_bars,
    write_by_day,
)
from tickloom.schemas import BAR_COLUMNS
from tickloom.session import table_path_for

LOOKBACK_AS_OF = dt.datetime(2026, 3, 20, 17, 0, 0, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 5


def current_bar_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve repeated vendor downloads into one current row per (symbol, bar_ts)
    and write that table (partitioned by trading day); a rerun replaces it, so a
    later download replaces the earlier row.  Returns the table read back."""
    cur = load_current_bars(spark, tables_dir, keep_fetched_ts=True)
    path = table_path_for(spark, tables_dir, "current_bars")
    write_by_day(cur.withColumn("day", ny_date("bar_ts")), path)
    return spark.read.parquet(path).select(*BAR_COLUMNS, "fetched_ts")


def latest_bar_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest bar start over all current bars, and how many symbols have a bar (and a close) then."""
    return latest_bar_time_op(load_current_bars(spark, tables_dir))


def lookback_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars of the last five trading dates up to 2026-03-20 17:00 UTC that closed by then."""
    bars = load_current_bars(spark, tables_dir)
    return lookback_filter_op(bars, LOOKBACK_AS_OF, LOOKBACK_DAYS).select(*BAR_COLUMNS)


def sort_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current bars ordered by symbol, then bar time (a range-partitioned global sort)."""
    return load_current_bars(spark, tables_dir).select(*BAR_COLUMNS).orderBy("symbol", "bar_ts")


def bar_source_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session bars built from prints against the vendor's current bars, matched on (symbol, bar_ts)."""
    vendor = (load_current_bars(spark, tables_dir).where(is_session_bar_start("bar_ts"))
              .select("symbol", "bar_ts", F.col("close").alias("vendor_close"),
                      F.col("volume").alias("vendor_volume")))
    ticks = (load_tick_bars(spark, tables_dir).where(is_session_bar_start("bar_ts"))
             .select("symbol", "bar_ts", F.col("close").alias("tick_close"),
                     F.col("volume").alias("tick_volume")))
    both = vendor.join(ticks, ["symbol", "bar_ts"], "full_outer")
    return both.select("symbol", "bar_ts", "vendor_close", "tick_close",
                       (F.col("tick_close") - F.col("vendor_close")).alias("close_diff"),
                       "vendor_volume", "tick_volume")


def bar_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor bars downloaded more than once: how many downloads, the first and latest
    close, whether any value changed, and how long after the first download the latest came.

    One hash aggregate keyed by (symbol, bar_ts) with map-side combine.
    """
    from tickloom.catalog import read_table
    from tickloom.functions.prices import nan_to_null
    from tickloom.session import use_utc

    use_utc(spark)
    hist = read_table(spark, tables_dir, "bar_history").withColumn("close", nan_to_null("close"))
    order = F.col("fetched_ts")
    values = F.struct("open", "high", "low", "close", "volume")
    agg = hist.groupBy("symbol", "bar_ts").agg(
        F.count_distinct("fetched_ts").alias("downloads"),
        F.min_by(values, order).alias("_first"),
        F.max_by(values, order).alias("_latest"),
        F.min("fetched_ts").alias("first_fetched_ts"),
        F.max("fetched_ts").alias("latest_fetched_ts"))
    delay = (F.unix_micros("latest_fetched_ts") - F.unix_micros("first_fetched_ts")) / F.lit(1_000_000.0)
    changed = ~(F.col("_first").eqNullSafe(F.col("_latest")))
    return agg.where(F.col("downloads") > 1).select(
        "symbol", "bar_ts", "downloads",
        F.col("_first.close").alias("first_close"), F.col("_latest.close").alias("latest_close"),
        (F.col("_latest.close") - F.col("_first.close")).alias("close_change"),
        changed.alias("revised"), delay.alias("revision_delay_s"))


BAR_REVISION_AUDIT_SQL = """WITH h AS (
  SELECT symbol, bar_ts, fetched_ts, "open", high, low,
         CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close", volume FROM bar_history),
g AS (
  SELECT symbol, bar_ts, count(DISTINCT fetched_ts)::BIGINT AS downloads,
         min(fetched_ts) AS f0, max(fetched_ts) AS f1
  FROM h GROUP BY symbol, bar_ts HAVING count(DISTINCT fetched_ts) > 1),
firsts AS (SELECT DISTINCT h.* FROM h JOIN g ON h.symbol = g.symbol AND h.bar_ts = g.bar_ts AND h.fetched_ts = g.f0),
lasts AS (SELECT DISTINCT h.* FROM h JOIN g ON h.symbol = g.symbol AND h.bar_ts = g.bar_ts AND h.fetched_ts = g.f1)
SELECT g.symbol, g.bar_ts, g.downloads, a."close" AS first_close, b."close" AS latest_close,
       b."close" - a."close" AS close_change,
       NOT ((a."open" IS NOT DISTINCT FROM b."open") AND (a.high IS NOT DISTINCT FROM b.high)
            AND (a.low IS NOT DISTINCT FROM b.low) AND (a."close" IS NOT DISTINCT FROM b."close")
            AND (a.volume IS NOT DISTINCT FROM b.volume)) AS revised,
       epoch(g.f1) - epoch(g.f0) AS revision_delay_s
FROM g JOIN firsts a ON a.symbol = g.symbol AND a.bar_ts = g.bar_ts
       JOIN lasts b ON b.symbol = g.symbol AND b.bar_ts = g.bar_ts"""


_SESSION_BAR_SQL = """dayofweek({c} AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
  AND ({c} AT TIME ZONE 'America/New_York')::TIME BETWEEN TIME '09:30:00' AND TIME '15:45:00'"""

CURRENT_BAR_TABLE_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, bar_ts, "open", high, low, "close", volume, fetched_ts FROM cur"""

LATEST_BAR_TIME_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT bar_ts AS latest_bar_ts, count(DISTINCT symbol)::BIGINT AS symbols,
       count(DISTINCT CASE WHEN "close" IS NOT NULL THEN symbol END)::BIGINT AS with_close
FROM cur WHERE bar_ts = (SELECT max(bar_ts) FROM cur) GROUP BY bar_ts"""

LOOKBACK_FILTER_SQL = f"""WITH {CURRENT_BARS_SQL},
days AS (
  SELECT DISTINCT (bar_ts AT TIME ZONE 'America/New_York')::DATE AS d FROM cur
  WHERE bar_ts <= TIMESTAMPTZ '2026-03-20 17:00:00+00' ORDER BY d DESC LIMIT 5
)
SELECT symbol, bar_ts, "open", high, low, "close", volume FROM cur
WHERE (bar_ts AT TIME ZONE 'America/New_York')::DATE IN (SELECT d FROM days)
  AND bar_ts + INTERVAL 15 MINUTE <= TIMESTAMPTZ '2026-03-20 17:00:00+00'"""

SORT_BARS_SQL = f"""WITH {CURRENT_BARS_SQL}
SELECT symbol, bar_ts, "open", high, low, "close", volume FROM cur ORDER BY symbol, bar_ts"""

BAR_SOURCE_RECONCILE_SQL = f"""WITH {CURRENT_BARS_SQL}, {VALID_PRINTS_SQL}, {TICK_BARS_SQL},
v AS (SELECT symbol, bar_ts, "close" AS vendor_close, volume AS vendor_volume FROM cur
      WHERE {_SESSION_BAR_SQL.format(c='bar_ts')}),
t AS (SELECT symbol, bar_ts, "close" AS tick_close, volume AS tick_volume FROM tb
      WHERE {_SESSION_BAR_SQL.format(c='bar_ts')})
SELECT coalesce(v.symbol, t.symbol) AS symbol, coalesce(v.bar_ts, t.bar_ts) AS bar_ts,
       vendor_close, tick_close, tick_close - vendor_close AS close_diff, vendor_volume, tick_volume
FROM v FULL OUTER JOIN t ON v.symbol = t.symbol AND v.bar_ts = t.bar_ts"""
