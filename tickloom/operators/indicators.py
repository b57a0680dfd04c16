"""Per-symbol indicators as window functions over bars.

Every window is ``PARTITION BY symbol ORDER BY bar_ts`` and frames count rows,
not time, so they run across nights, weekends and absent bars.  All columns
share one window specification, so Spark plans a single exchange and a single
sort for the whole feature set.  A symbol's bars are bounded by time (26
fifteen-minute bars per session), so a hot symbol does not make a hot task the
way its trade prints would.

Rolling statistics carry a count guard: Spark would otherwise aggregate a
partial frame during warm-up or over a missing close, where the indicator is
defined as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMA_BARS = 20
MOMENTUM_BARS = 5
BAND_BARS = 30
BAND_DEVIATIONS = 2


def by_symbol(order_col: str = "bar_ts", key: str = "symbol"):
    return Window.partitionBy(key).orderBy(order_col)


def _trailing(n: int, order_col: str = "bar_ts", key: str = "symbol"):
    return by_symbol(order_col, key).rowsBetween(1 - n, Window.currentRow)


def carried_close(close: str = "close", order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """The latest non-null close at or before the row."""
    w = by_symbol(order_col, key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(close, ignorenulls=True).over(w)


def simple_return(carried: Column, order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """f[t] / f[t-1] - 1 on a carried-forward close ``f``; NULL on a symbol's first row."""
    prev = F.lag(carried, 1).over(by_symbol(order_col, key))
    return F.try_divide(carried, prev) - F.lit(1.0)


def forward(c: Column | str, horizon: int = 1, order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """The value ``horizon`` rows later in the same symbol; NULL near the end."""
    return F.lead(c, horizon).over(by_symbol(order_col, key))


def sma(close: str = "close", n: int = SMA_BARS, order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """Mean of this and the n-1 previous closes; NULL unless all n exist and are non-null."""
    frame = _trailing(n, order_col, key)
    return F.when(F.count(close).over(frame) == n, F.avg(close).over(frame))


def momentum(close: str = "close", n: int = MOMENTUM_BARS, order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """close[t] - close[t-n]: a difference of prices, not a ratio."""
    return F.col(close) - F.lag(close, n).over(by_symbol(order_col, key))


def rolling_std(close: str = "close", n: int = BAND_BARS, order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """Sample standard deviation (divisor n-1) of the last n closes, all non-null."""
    frame = _trailing(n, order_col, key)
    return F.when(F.count(close).over(frame) == n, F.stddev_samp(close).over(frame))


def bollinger(close: str = "close", n: int = BAND_BARS, k: float = BAND_DEVIATIONS,
              order_col: str = "bar_ts", key: str = "symbol") -> tuple[Column, Column, Column]:
    """(upper, lower, width): mean +/- k deviations over n closes, width = upper - lower."""
    frame = _trailing(n, order_col, key)
    full = F.count(close).over(frame) == n
    mid = F.avg(close).over(frame)
    sd = F.stddev_samp(close).over(frame)
    upper = F.when(full, mid + F.lit(k) * sd)
    lower = F.when(full, mid - F.lit(k) * sd)
    return upper, lower, upper - lower


def band_width(close: str = "close", n: int = BAND_BARS, k: float = BAND_DEVIATIONS,
               order_col: str = "bar_ts", key: str = "symbol") -> Column:
    """Bollinger band width written directly as 2k deviations (not divided by the mean)."""
    return F.lit(2.0 * k) * rolling_std(close, n, order_col, key)


def add_features(bars: DataFrame, with_forward: bool = True) -> DataFrame:
    """Bars plus ret, fwd_ret, sma_20, momentum_5 and boll_width_30.

    ``ret`` uses closes carried forward over gaps, so a missing close after a
    known one has return 0 and gives the previous bar a label of 0.  The
    other indicators use raw closes and are missing when a close they need is.
    """
    df = bars.withColumn("_carried", carried_close())
    df = df.withColumn("ret", simple_return(F.col("_carried")))
    if with_forward:
        df = df.withColumn("fwd_ret", forward("ret"))
    df = (df.withColumn("sma_20", sma())
            .withColumn("momentum_5", momentum())
            .withColumn("boll_width_30", band_width()))
    return df.drop("_carried")
