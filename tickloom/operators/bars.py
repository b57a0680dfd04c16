"""Bars: resolving vendor downloads, cleaning trade prints, OHLCV aggregation.

Scale notes
-----------
* ``current_bars`` is a hash aggregate keyed by (symbol, bar_ts) with
  ``max_by`` per column, so it combines map-side before the shuffle and no
  single symbol is ever gathered into one task.
* ``ohlcv_bars`` aggregates by (symbol, time bucket) with partial aggregation:
  a symbol carrying a third of all prints costs one partial row per map task
  and bucket, not one task holding all its prints.  First/last price use
  ``min_by``/``max_by`` on the (ts, seq) ordering, which Spark runs as a
  sort-based aggregate that spills instead of failing.
* ``unique_prints`` spreads prints by symbol and quarter hour, so a hot symbol
  goes to many tasks, and replays are removed before any per-symbol work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import is_valid_price, nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close")


def current_bars(bar_history: DataFrame, keep_fetched_ts: bool = False) -> DataFrame:
    """One row per (symbol, bar_ts): the values of the most recent download.

    Copies of a download (equal symbol, bar_ts, fetched_ts) are identical, so
    ties cannot mix rows.  All-null bars stay as rows; NaN prices become NULL.
    """
    order = F.col("fetched_ts")
    aggs = [F.max_by(c, order).alias(c) for c in (*PRICE_COLUMNS, "volume")]
    aggs.append(F.max("fetched_ts").alias("fetched_ts"))
    cur = bar_history.groupBy("symbol", "bar_ts").agg(*aggs)
    cols = ["symbol", "bar_ts"]
    cols += [nan_to_null(c).alias(c) for c in PRICE_COLUMNS]
    cols.append("volume")
    if keep_fetched_ts:
        cols.append("fetched_ts")
    return cur.select(*cols)


def first_bars(bar_history: DataFrame) -> DataFrame:
    """One row per (symbol, bar_ts): the values of the earliest download."""
    order = F.col("fetched_ts")
    aggs = [F.min_by(c, order).alias(c) for c in (*PRICE_COLUMNS, "volume")]
    cur = bar_history.groupBy("symbol", "bar_ts").agg(*aggs)
    return cur.select("symbol", "bar_ts", *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS], "volume")


def unique_prints(ticks: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Each print once: replays repeat the whole row under the same ``tick_id``.

    So all copies of a print share its symbol and quarter hour, and meet when prints are shuffled by
    these.  Bars built from the result then combine in the same task, before their own shuffle.
    Prints without an id count once per value of ``symbol``.
    """
    quarter = F.when(F.col("tick_id").isNotNull(), F.floor(F.unix_seconds("ts") / 900))
    copies = Window.partitionBy("tick_id", symbol, "_quarter").orderBy("tick_id")
    return (ticks.withColumn("_quarter", quarter).repartition(symbol, "_quarter")
            .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").select(*ticks.columns))


def valid_prints(ticks: DataFrame) -> DataFrame:
    """Unique prints with a usable price (non-null, finite, above zero).

    The price test runs before the de-duplication shuffle so bad prints are
    never shuffled; copies share the price, so the order does not matter.
    """
    return unique_prints(ticks.where(is_valid_price("price")))


def bucket_start(ts, minutes: int):
    """Start of the UTC-aligned bucket of ``minutes`` holding ``ts``."""
    return F.window(ts, f"{minutes} minutes").start


def ohlcv_bars(prints: DataFrame, minutes: int = 15, with_count: bool = False) -> DataFrame:
    """OHLCV bars per symbol and UTC-aligned bucket from valid, unique prints.

    open/close are the first/last price by (ts, seq); volume sums the non-null
    sizes and is NULL when every size is NULL.
    """
    order = F.struct("ts", "seq")
    aggs = [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("size").alias("volume"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("prints"))
    # Grouping on the window itself (not its start) lets the same plan run as a
    # watermarked streaming aggregation.
    grouped = prints.groupBy("symbol", F.window("ts", f"{minutes} minutes").alias("_w")).agg(*aggs)
    names = ["open", "high", "low", "close", "volume"] + (["prints"] if with_count else [])
    return grouped.select("symbol", F.col("_w.start").alias("bar_ts"), *names)


def last_print_per_group(prints: DataFrame, *keys) -> DataFrame:
    """Per group: the last print's price and time by (ts, seq)."""
    order = F.struct("ts", "seq")
    return prints.groupBy(*keys).agg(
        F.max_by("price", order).alias("close"),
        F.max("ts").alias("last_ts"),
    )


def latest_bar_time(bars: DataFrame) -> DataFrame:
    """One row: the greatest bar start, the symbols with a bar then, and how many have a close."""
    latest = bars.agg(F.max("bar_ts").alias("latest_bar_ts"))
    # A one-row frame: its broadcast size is bounded by construction.
    at_latest = bars.join(F.broadcast(latest), bars.bar_ts == latest.latest_bar_ts, "inner")
    return at_latest.groupBy("latest_bar_ts").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct(F.when(F.col("close").isNotNull(), F.col("symbol"))).alias("with_close"),
    )
