"""Indicators of new bars, computed as they arrive and repaired when an earlier bar comes late.

Every bar is used in its earliest download.  A batch stores the downloads it brings that are new or
earlier than those known.  From the first changed bar of a symbol on, the indicators are then
computed again with the window functions of the batch job, over the few bars before it that they
look back on.  Each batch has its own folder of output, and the newest one counts for a bar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import stream_table
from tickloom.functions.prices import nan_to_null
from tickloom.operators.indicators import BAND_BARS, add_features
from tickloom.session import table_path_for
from tickloom.streaming.common import StreamPaths, consume, newest, prepare, read_batches, write_batch

_USED_BARS = "symbol string, bar_ts timestamp, close double, fetched_ts timestamp"
_FEATURES = "symbol string, bar_ts timestamp, close double, ret double, sma_20 double, momentum_5 double, boll_width_30 double"
_COLUMNS = ["symbol", "bar_ts", "close", "ret", "sma_20", "momentum_5", "boll_width_30"]


def _earliest(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "bar_ts").agg(F.min_by("close", "fetched_ts").alias("close"), F.min("fetched_ts").alias("fetched_ts"))


def features_since(bars: DataFrame) -> DataFrame:
    """Indicators of the bars from each symbol's ``since`` on.

    Of the bars before, the last 30 are read, and the last one with a close, which is carried over gaps.
    """
    back = Window.partitionBy("symbol").orderBy(F.desc("bar_ts")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (bars.where("bar_ts < since").withColumn("_nth", F.count("*").over(back)).withColumn("_known", F.count("close").over(back))
              .where((F.col("_nth") <= BAND_BARS) | (F.col("_known") == 1) & F.col("close").isNotNull()))
    rows = before.select(*bars.columns).unionByName(bars.where("bar_ts >= since"))
    return add_features(rows, with_forward=False).where("bar_ts >= since").select(*_COLUMNS)


def run_bar_features(spark: SparkSession, tables_dir: str, paths: StreamPaths,
                     max_files: int | None = None) -> DataFrame:
    """One row per bar so far, as if all downloads had been there from the start."""
    prepare(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = _earliest(read_batches(spark, paths.stored, _USED_BARS, batch_id)).select("symbol", "bar_ts", F.col("fetched_ts").alias("known_ts"))
        new = _earliest(batch.withColumn("close", nan_to_null("close"))).join(known, ["symbol", "bar_ts"], "left")
        write_batch(new.where("known_ts is null or fetched_ts < known_ts").drop("known_ts"), paths.stored, batch_id)
        used = read_batches(spark, paths.stored, _USED_BARS)
        since = used.where(F.col("batch_id") == batch_id).groupBy("symbol").agg(F.min("bar_ts").alias("since"))
        write_batch(features_since(_earliest(used).join(since, "symbol")), paths.output, batch_id)

    consume(stream_table(spark, tables_dir, "bar_history", max_files), on_batch, paths.checkpoint)
    return read_features(spark, paths.output)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The newest indicators of every bar that ``run_bar_features`` has stored."""
    return newest(read_batches(spark, path, _FEATURES), "symbol", "bar_ts").select(*_COLUMNS)


def stream_bar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream vendor bars into per-bar indicators (first download of each bar used)."""
    return run_bar_features(spark, tables_dir, StreamPaths.under(table_path_for(spark, tables_dir, "stream_bar_features")))
