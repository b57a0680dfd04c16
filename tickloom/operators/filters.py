"""Row filters: trading universe, market hours, look-back window, complete rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.calendar import in_session, ny_date


def universe_filter(df: DataFrame, universe: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """Keep rows whose symbol is listed (exact match); repeats are kept.

    A left-semi join: the watchlist side is deduplicated by the join itself,
    and adaptive execution broadcasts it when its measured size is small.
    """
    listed = universe.select(F.col("symbol").alias(symbol_col))
    return df.join(listed, on=symbol_col, how="left_semi").select(*df.columns)


def market_hours_filter(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Keep rows whose time falls in the regular US session, both ends included."""
    return df.where(in_session(ts_col))


def lookback_filter(bars: DataFrame, as_of: dt.datetime, days: int = 5,
                    interval_minutes: int = 15) -> DataFrame:
    """Keep bars of the last ``days`` trading dates up to ``as_of`` that closed by then.

    Trading dates are the distinct New York dates of bar starts at or before
    ``as_of``; the distinct-date set is tiny (one row per date), so the
    top-``days`` list is a bounded broadcast.
    """
    as_of_lit = F.lit(as_of).cast("timestamp")
    dated = bars.withColumn("_day", ny_date("bar_ts"))
    recent_days = (dated.where(F.col("bar_ts") <= as_of_lit)
                   .select("_day").distinct()
                   .orderBy(F.desc("_day")).limit(days))
    kept = dated.join(F.broadcast(recent_days), "_day", "left_semi")
    closes = F.col("bar_ts") + F.expr(f"INTERVAL {interval_minutes} MINUTES")
    return kept.where(closes <= as_of_lit).drop("_day")


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    """Keep rows where every listed column is non-null and finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return df.where(cond)
