"""Indicator jobs over current vendor bars (and over bars built from prints).

Every job here is one pass of window functions over ``PARTITION BY symbol
ORDER BY bar_ts``: a single shuffle of bars by symbol and a single sort, with
all indicators evaluated in the same window operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import indicators as ind
from tickloom.operators.bars import bucket_start
from tickloom.operators.filters import drop_incomplete as drop_incomplete_op
from tickloom.operators.model import feature_array
from tickloom.operators.ranking import newest_per_symbol
from tickloom.plans.common import (
    CURRENT_BARS_SQL,
    FEATURE_REPORT,
    TICK_BARS_SQL,
    VALID_PRINTS_SQL,
    features_sql,
    load_current_bars,
    load_features,
    load_tick_bars,
    write_by_day,
)
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.session import table_path_for
from tickloom.functions.calendar import ny_date

REFIT_AS_OF = dt.datetime(2026, 3, 20, 17, 0, 0, tzinfo=dt.timezone.utc)


def simple_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's return from the previous bar's close, carrying the last known close over gaps."""
    bars = load_current_bars(spark, tables_dir)
    return bars.select("symbol", "bar_ts", ind.simple_return(ind.carried_close()).alias("ret"))


def forward_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bar's label: the next bar's simple return (NULL on a symbol's last bar)."""
    bars = load_current_bars(spark, tables_dir)
    with_ret = bars.withColumn("ret", ind.simple_return(ind.carried_close()))
    return with_ret.select("symbol", "bar_ts", ind.forward("ret").alias("fwd_ret"))


def sma_20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-bar simple moving average of closes, missing until 20 non-null closes exist."""
    bars = load_current_bars(spark, tables_dir)
    return bars.select("symbol", "bar_ts", ind.sma().alias("sma_20"))


def momentum_5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-bar momentum: close minus the close five bars earlier."""
    bars = load_current_bars(spark, tables_dir)
    return bars.select("symbol", "bar_ts", ind.momentum().alias("momentum_5"))


def rolling_std_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of the last 30 closes (all 30 present)."""
    bars = load_current_bars(spark, tables_dir)
    return bars.select("symbol", "bar_ts", ind.rolling_std().alias("std_30"))


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bar Bollinger bands at two deviations; width = upper - lower (four deviations)."""
    bars = load_current_bars(spark, tables_dir)
    upper, lower, width = ind.bollinger()
    out = bars.select("symbol", "bar_ts", upper.alias("upper"), lower.alias("lower"), width.alias("width"))
    return out


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All features for every current bar (unrounded)."""
    return load_features(spark, tables_dir).select(*FEATURE_REPORT)


def feature_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the features of every current bar and write the features table,
    partitioned by New York trading day; returns the table read back."""
    feats = feature_table(spark, tables_dir).withColumn("day", ny_date("bar_ts"))
    path = table_path_for(spark, tables_dir, "features")
    write_by_day(feats, path)
    back = spark.read.parquet(path)
    return back.select(*FEATURE_REPORT)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows usable for training: every feature and the label present and finite."""
    feats = feature_table(spark, tables_dir)
    return drop_incomplete_op(feats, [*FEATURE_COLUMNS, "fwd_ret"])


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training matrix: [close, ret, sma_20, momentum_5, boll_width_30] and label fwd_ret."""
    rows = drop_incomplete_op(feature_table(spark, tables_dir), [*FEATURE_COLUMNS, "fwd_ret"])
    arr = feature_array(rows)
    return arr.select("symbol", "bar_ts",
                      "features",
                      F.col("fwd_ret").alias("label"))


def latest_cross_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows at the single latest bar time over all symbols (lagging symbols drop out)."""
    feats = feature_table(spark, tables_dir)
    latest = feats.agg(F.max("bar_ts").alias("_latest"))
    # One-row frame: bounded broadcast.
    out = feats.join(F.broadcast(latest), feats.bar_ts == latest._latest).drop("_latest")
    return out.select("symbol", "bar_ts", "close", "ret", "sma_20", "momentum_5", "boll_width_30")


def default_filled_rows(feats: DataFrame) -> DataFrame:
    """The original scorer's rows: each symbol's complete row at the latest complete
    bar time, with the history-based features reset as a one-row window leaves them."""
    complete = drop_incomplete_op(feats, [*FEATURE_COLUMNS, "fwd_ret"])
    latest = complete.agg(F.max("bar_ts").alias("_latest"))
    at = complete.join(F.broadcast(latest), complete.bar_ts == latest._latest).drop("_latest")
    return at.select("symbol", "bar_ts", "close",
                     F.lit(0.0).alias("ret"),
                     F.col("close").alias("sma_20"),
                     F.lit(0.0).alias("momentum_5"),
                     F.lit(None).cast("double").alias("boll_width_30"))


def fill_feature_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scoring row per symbol, features reset to the one-row defaults."""
    return default_filled_rows(feature_table(spark, tables_dir))


def tick_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features over 15-minute bars built from trade prints instead of vendor bars."""
    bars = load_tick_bars(spark, tables_dir)
    return ind.add_features(bars).select(*FEATURE_REPORT)


def training_rows_as_of(bars: DataFrame, as_of: dt.datetime, interval_minutes: int = 15) -> DataFrame:
    """Training rows a refit at ``as_of`` may use: bars closed by then, features
    computed on them alone, and only rows whose label bar has also closed."""
    closed = bars.where(F.col("bar_ts") + F.expr(f"INTERVAL {interval_minutes} MINUTES")
                        <= F.lit(as_of).cast("timestamp"))
    feats = ind.add_features(closed)
    return drop_incomplete_op(feats, [*FEATURE_COLUMNS, "fwd_ret"])


def training_set_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for a refit at 2026-03-20 17:00 UTC, with no label from after it."""
    rows = training_rows_as_of(load_current_bars(spark, tables_dir), REFIT_AS_OF)
    return rows.select(*FEATURE_REPORT)


def newest_complete_rows(feats: DataFrame) -> DataFrame:
    """Each symbol's newest row whose five features are all present."""
    return newest_per_symbol(drop_incomplete_op(feats, FEATURE_COLUMNS))


# ---------------------------------------------------------------- reference SQL

SIMPLE_RETURN_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT symbol, bar_ts, ret FROM feat"
FORWARD_RETURN_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT symbol, bar_ts, fwd_ret FROM feat"
SMA_20_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT symbol, bar_ts, sma_20 FROM feat"
MOMENTUM_5_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT symbol, bar_ts, momentum_5 FROM feat"
ROLLING_STD_30_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT symbol, bar_ts, std_30 FROM feat"
BOLLINGER_BANDS_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()}
SELECT symbol, bar_ts, mid_30 + 2 * std_30 AS upper, mid_30 - 2 * std_30 AS lower,
       (mid_30 + 2 * std_30) - (mid_30 - 2 * std_30) AS width
FROM feat"""

_FEATURE_SELECT = """symbol, bar_ts, "close", ret, fwd_ret, sma_20, momentum_5,
       boll_width_30"""
_COMPLETE = """"close" IS NOT NULL AND isfinite("close") AND ret IS NOT NULL AND isfinite(ret)
  AND fwd_ret IS NOT NULL AND isfinite(fwd_ret) AND sma_20 IS NOT NULL AND isfinite(sma_20)
  AND momentum_5 IS NOT NULL AND isfinite(momentum_5) AND boll_width_30 IS NOT NULL AND isfinite(boll_width_30)"""
_SCORABLE = """"close" IS NOT NULL AND isfinite("close") AND ret IS NOT NULL AND isfinite(ret)
  AND sma_20 IS NOT NULL AND isfinite(sma_20)
  AND momentum_5 IS NOT NULL AND isfinite(momentum_5) AND boll_width_30 IS NOT NULL AND isfinite(boll_width_30)"""

FEATURE_TABLE_BUILD_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT {_FEATURE_SELECT} FROM feat"
DROP_INCOMPLETE_SQL = f"WITH {CURRENT_BARS_SQL}, {features_sql()} SELECT {_FEATURE_SELECT} FROM feat WHERE {_COMPLETE}"
FEATURE_MATRIX_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()}
SELECT symbol, bar_ts,
       ["close", ret, sma_20, momentum_5, boll_width_30] AS features,
       fwd_ret AS label
FROM feat WHERE {_COMPLETE}"""
LATEST_CROSS_SECTION_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()}
SELECT symbol, bar_ts, "close", ret, sma_20, momentum_5, boll_width_30
FROM feat WHERE bar_ts = (SELECT max(bar_ts) FROM feat)"""
FILL_FEATURE_DEFAULTS_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()},
complete AS (SELECT * FROM feat WHERE {_COMPLETE})
SELECT symbol, bar_ts, "close", 0.0::DOUBLE AS ret, "close" AS sma_20, 0.0::DOUBLE AS momentum_5,
       NULL::DOUBLE AS boll_width_30
FROM complete WHERE bar_ts = (SELECT max(bar_ts) FROM complete)"""
TICK_FEATURE_TABLE_SQL = f"""WITH {VALID_PRINTS_SQL}, {TICK_BARS_SQL}, {features_sql('tb')}
SELECT {_FEATURE_SELECT} FROM feat"""
TRAINING_SET_AS_OF_SQL = f"""WITH {CURRENT_BARS_SQL},
closed AS (SELECT * FROM cur WHERE bar_ts + INTERVAL 15 MINUTE <= TIMESTAMPTZ '2026-03-20 17:00:00+00'),
{features_sql('closed')}
SELECT {_FEATURE_SELECT} FROM feat WHERE {_COMPLETE}"""

# Features over the first download of each bar (the bars a stream uses), without the label.
FIRST_BARS_SQL = """
fb AS (
  SELECT symbol, bar_ts, "open", high, low, CASE WHEN isnan("close") THEN NULL ELSE "close" END AS "close", volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY fetched_ts) AS rn FROM bar_history)
  WHERE rn = 1)"""

STREAM_BAR_FEATURES_SQL = f"""WITH {FIRST_BARS_SQL}, {features_sql('fb')}
SELECT symbol, bar_ts, "close", ret, sma_20, momentum_5, boll_width_30
FROM feat"""
