"""Shared inputs of the jobs: current bars, clean prints, and the feature set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.prices import is_valid_price
from tickloom.operators.bars import current_bars, ohlcv_bars, valid_prints
from tickloom.operators.indicators import add_features
from tickloom.session import use_utc

FEATURE_REPORT = ["symbol", "bar_ts", "close", "ret", "fwd_ret", "sma_20", "momentum_5", "boll_width_30"]


def load_current_bars(spark: SparkSession, tables_dir: str, keep_fetched_ts: bool = False) -> DataFrame:
    use_utc(spark)
    return current_bars(read_table(spark, tables_dir, "bar_history"), keep_fetched_ts)


def load_valid_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return valid_prints(read_table(spark, tables_dir, "tick_prints"))


def load_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints with a valid price, replays included: an as-of lookup finds the same price either way,
    and can drop prints that no probe needs before anything is shuffled."""
    use_utc(spark)
    return read_table(spark, tables_dir, "tick_prints").where(is_valid_price("price"))


def load_tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ohlcv_bars(load_valid_prints(spark, tables_dir), minutes=15)


def load_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_features(load_current_bars(spark, tables_dir))


# DuckDB: the current bars (latest download per symbol and bar, NaN prices as NULL).
CURRENT_BARS_SQL = """
cur AS (
  SELECT symbol, bar_ts,
         CASE WHEN isnan("open") THEN NULL ELSE "open" END AS "open",
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close",
         volume, fetched_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_ts DESC) AS rn
        FROM bar_history)
  WHERE rn = 1
)"""

# DuckDB: features over a bars relation named {src}, producing relation {name}.
FEATURES_SQL_TEMPLATE = """
{name}_a AS (
  SELECT *,
         last_value("close" IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
         count("close") OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
         avg("close") OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS a20,
         count("close") OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30,
         avg("close") OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS a30,
         stddev_samp("close") OVER (PARTITION BY symbol ORDER BY bar_ts ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
         lag("close", 5) OVER (PARTITION BY symbol ORDER BY bar_ts) AS close_5
  FROM {src}
),
{name}_b AS (
  SELECT *, carried / lag(carried) OVER (PARTITION BY symbol ORDER BY bar_ts) - 1 AS ret
  FROM {name}_a
),
{name} AS (
  SELECT symbol, bar_ts, "open", high, low, "close", volume, ret,
         lead(ret) OVER (PARTITION BY symbol ORDER BY bar_ts) AS fwd_ret,
         CASE WHEN n20 = 20 THEN a20 END AS sma_20,
         "close" - close_5 AS momentum_5,
         CASE WHEN n30 = 30 THEN 4 * s30 END AS boll_width_30,
         CASE WHEN n30 = 30 THEN a30 END AS mid_30,
         CASE WHEN n30 = 30 THEN s30 END AS std_30
  FROM {name}_b
)"""


def features_sql(src: str = "cur", name: str = "feat") -> str:
    return FEATURES_SQL_TEMPLATE.format(src=src, name=name)


# DuckDB: valid prints, one row per tick_id.
VALID_PRINTS_SQL = """
vp AS (
  SELECT tick_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(seq) AS seq,
         any_value(price) AS price, any_value(size) AS size, any_value(recv_ts) AS recv_ts
  FROM tick_prints
  WHERE price IS NOT NULL AND isfinite(price) AND price > 0
  GROUP BY tick_id
)"""

# DuckDB: 15-minute OHLCV bars from valid prints (relation vp).
TICK_BARS_SQL = """
tb AS (
  SELECT symbol, time_bucket(INTERVAL 15 MINUTE, ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS bar_ts,
         arg_min(price, (ts, seq)) AS "open", max(price) AS high, min(price) AS low,
         arg_max(price, (ts, seq)) AS "close", sum(size)::BIGINT AS volume
  FROM vp GROUP BY ALL
)"""


def write_by_day(df: DataFrame, path: str, day_col: str = "day", order=("symbol", "bar_ts")) -> None:
    """Overwrite ``path`` with ``df`` partitioned by trading day.

    Rows are range-partitioned on (day, symbol) so a large day is split across
    several writers and files are sorted by symbol and time (tight Parquet
    min/max statistics for later pushdown), instead of one task per day.
    """
    (df.repartitionByRange(day_col, order[0])
       .sortWithinPartitions(day_col, *order)
       .write.mode("overwrite").partitionBy(day_col).parquet(path))
