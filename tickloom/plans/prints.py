"""Jobs over raw trade prints and quote polls: bar building, filters and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.calendar import is_session_bar_start, ny_date
from tickloom.functions.prices import resolve_price
from tickloom.operators.bars import bucket_start, last_print_per_group, ohlcv_bars
from tickloom.operators.filters import market_hours_filter as market_hours_op
from tickloom.operators.filters import universe_filter as universe_filter_op
from tickloom.plans.common import TICK_BARS_SQL, VALID_PRINTS_SQL, load_valid_prints, write_by_day
from tickloom.schemas import BAR_COLUMNS
from tickloom.session import table_path_for, use_utc

LATE_ALLOWANCE_MINUTES = 15
BAR_MINUTES = 15


def minute_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol, with the number of valid prints."""
    return ohlcv_bars(load_valid_prints(spark, tables_dir), minutes=1, with_count=True)


def daily_last_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's last valid print of each New York date (all hours): the day's last one-minute close."""
    prints = load_valid_prints(spark, tables_dir).withColumn("day", ny_date("ts"))
    return last_print_per_group(prints, "symbol", "day").select("symbol", "day", "close", "last_ts")


def universe_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints whose symbol is on the watchlist (exact match), repeats kept."""
    use_utc(spark)
    return universe_filter_op(read_table(spark, tables_dir, "tick_prints"),
                              read_table(spark, tables_dir, "watchlist"))


def market_hours_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade prints inside the regular US session (weekdays 09:30-16:00 New York, ends included)."""
    use_utc(spark)
    return market_hours_op(read_table(spark, tables_dir, "tick_prints"))


def tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute OHLCV bars from valid, de-duplicated prints at any hour."""
    return ohlcv_bars(load_valid_prints(spark, tables_dir), minutes=BAR_MINUTES)


def tick_bar_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build 15-minute bars from prints (replays dropped) and write them as the
    bars table partitioned by trading day; returns the table read back."""
    bars = tick_bars(spark, tables_dir).withColumn("day", ny_date("bar_ts"))
    path = table_path_for(spark, tables_dir, "tick_bars")
    write_by_day(bars, path)
    return spark.read.parquet(path).select(*BAR_COLUMNS)


def session_tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor-style session bars from prints: only bars starting 09:30-15:45 New York on weekdays."""
    prints = load_valid_prints(spark, tables_dir)
    in_bar = prints.where(is_session_bar_start(bucket_start("ts", BAR_MINUTES)))
    return ohlcv_bars(in_bar, minutes=BAR_MINUTES)


def late_print_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and bar, prints that arrived after the bar closed plus a 15-minute allowance."""
    prints = load_valid_prints(spark, tables_dir).withColumn("bar_ts", bucket_start("ts", BAR_MINUTES))
    deadline = F.col("bar_ts") + F.expr(f"INTERVAL {BAR_MINUTES + LATE_ALLOWANCE_MINUTES} MINUTES")
    late = F.col("recv_ts") > deadline
    delay_s = (F.unix_micros("recv_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    agg = prints.groupBy("symbol", "bar_ts").agg(
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.lit(1)).alias("total"),
        F.max(F.when(late, delay_s)).alias("max_delay_s"),
    )
    return agg.where(F.col("late") > 0)


def unlisted_symbol_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols seen in prints or polls but not listed, and listed symbols never seen."""
    use_utc(spark)
    prints = read_table(spark, tables_dir, "tick_prints").groupBy("symbol").agg(F.count(F.lit(1)).alias("prints"))
    polls = read_table(spark, tables_dir, "quote_polls").groupBy("symbol").agg(F.count(F.lit(1)).alias("polls"))
    listed = read_table(spark, tables_dir, "watchlist").select("symbol", F.lit(True).alias("listed"))
    seen = prints.join(polls, "symbol", "full_outer")
    allsym = seen.join(listed, "symbol", "full_outer")
    n_prints = F.coalesce("prints", F.lit(0)).cast("long")
    n_polls = F.coalesce("polls", F.lit(0)).cast("long")
    is_listed = F.coalesce("listed", F.lit(False))
    kind = (F.when(~is_listed, F.lit("unlisted"))
            .when((n_prints == 0) & (n_polls == 0), F.lit("silent")))
    return (allsym.select("symbol", kind.alias("kind"), n_prints.alias("prints"), n_polls.alias("polls"))
            .where(F.col("kind").isNotNull()))


def quote_price_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One price per quote poll: the first of last, market and minute-close price that is usable."""
    use_utc(spark)
    price, source = resolve_price()
    polls = read_table(spark, tables_dir, "quote_polls")
    return polls.select("poll_id", "symbol", "ts", "seq", price.alias("price"), source.alias("source"))


_SESSION_SQL = """dayofweek({c} AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
  AND ({c} AT TIME ZONE 'America/New_York')::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'"""
_SESSION_BAR_SQL = """dayofweek({c} AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
  AND ({c} AT TIME ZONE 'America/New_York')::TIME BETWEEN TIME '09:30:00' AND TIME '15:45:00'"""

MINUTE_BARS_SQL = f"""WITH {VALID_PRINTS_SQL}
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_ts,
       arg_min(price, (ts, seq)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq)) AS "close", sum(size)::BIGINT AS volume, count(*)::BIGINT AS prints
FROM vp GROUP BY ALL"""

DAILY_LAST_CLOSE_SQL = f"""WITH {VALID_PRINTS_SQL}
SELECT symbol, (ts AT TIME ZONE 'America/New_York')::DATE AS day,
       arg_max(price, (ts, seq)) AS "close", max(ts) AS last_ts
FROM vp GROUP BY ALL"""

UNIVERSE_FILTER_SQL = """SELECT * FROM tick_prints WHERE symbol IN (SELECT symbol FROM watchlist)"""

MARKET_HOURS_FILTER_SQL = f"""SELECT * FROM tick_prints WHERE {_SESSION_SQL.format(c='ts')}"""

TICK_BAR_BUILD_SQL = f"""WITH {VALID_PRINTS_SQL}, {TICK_BARS_SQL} SELECT * FROM tb"""

SESSION_TICK_BARS_SQL = f"""WITH {VALID_PRINTS_SQL}, {TICK_BARS_SQL}
SELECT * FROM tb WHERE {_SESSION_BAR_SQL.format(c='bar_ts')}"""

LATE_PRINT_AUDIT_SQL = f"""WITH {VALID_PRINTS_SQL},
b AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_ts FROM vp)
SELECT symbol, bar_ts,
       count(*) FILTER (WHERE recv_ts > bar_ts + INTERVAL 30 MINUTE)::BIGINT AS late,
       count(*)::BIGINT AS total,
       max(epoch_us(recv_ts) - epoch_us(ts)) FILTER (WHERE recv_ts > bar_ts + INTERVAL 30 MINUTE) / 1e6 AS max_delay_s
FROM b GROUP BY ALL
HAVING count(*) FILTER (WHERE recv_ts > bar_ts + INTERVAL 30 MINUTE) > 0"""

UNLISTED_SYMBOL_REPORT_SQL = """WITH
p AS (SELECT symbol, count(*) AS n FROM tick_prints GROUP BY symbol),
q AS (SELECT symbol, count(*) AS n FROM quote_polls GROUP BY symbol),
seen AS (SELECT coalesce(p.symbol, q.symbol) AS symbol, coalesce(p.n, 0) AS prints, coalesce(q.n, 0) AS polls
         FROM p FULL OUTER JOIN q ON p.symbol = q.symbol)
SELECT symbol, 'unlisted' AS kind, prints::BIGINT AS prints, polls::BIGINT AS polls FROM seen
WHERE symbol NOT IN (SELECT symbol FROM watchlist)
UNION ALL
SELECT symbol, 'silent', 0::BIGINT, 0::BIGINT FROM watchlist WHERE symbol NOT IN (SELECT symbol FROM seen)"""

QUOTE_PRICE_RESOLVE_SQL = """SELECT poll_id, symbol, ts, seq,
  CASE WHEN isfinite(last_price) THEN last_price WHEN isfinite(market_price) THEN market_price
       WHEN isfinite(minute_close) THEN minute_close END AS price,
  CASE WHEN isfinite(last_price) THEN 'last_price' WHEN isfinite(market_price) THEN 'market_price'
       WHEN isfinite(minute_close) THEN 'minute_close' END AS source
FROM quote_polls"""
