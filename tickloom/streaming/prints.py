"""Streams over trade prints and quote polls: de-duplication, bars, resolved prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickloom.catalog import stream_table
from tickloom.functions.prices import is_valid_price, resolve_price
from tickloom.operators.bars import unique_prints
from tickloom.schemas import BAR_COLUMNS, TICK_PRINTS
from tickloom.session import table_path_for
from tickloom.streaming.common import (
    BATCH,
    StreamPaths,
    append_to_files,
    consume,
    prepare,
    read_batches,
    run_to_end,
    write_batch,
)

# How far the newest print must be ahead before a bar counts as closed.
BAR_LATENESS = "15 minutes"
BAR_MINUTES = 15

_STORED_PRINTS = StructType([*TICK_PRINTS.fields, StructField("recv_day", DateType())])
_EDGE = "struct<ts:timestamp,seq:bigint,price:double>"
_PARTIAL_BARS = f"symbol string, bar_ts timestamp, first {_EDGE}, last {_EDGE}, high double, low double, volume bigint"


def store_new_prints(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the prints of a batch that no earlier batch had, and return them as stored.

    Replays repeat the arrival time too, so a batch is compared only with the stored prints of its
    own arrival dates, which are folders of the table.  The first batch has nothing to be compared with.
    """
    spark = batch.sparkSession
    # Prints without an id count as one, whatever their symbol.
    fresh = batch.withColumn("recv_day", F.to_date("recv_ts")).withColumn("_symbol", F.when(F.col("tick_id").isNotNull(), F.col("symbol")))
    if batch_id > 0:
        days = [row[0] for row in fresh.select("recv_day").distinct().collect()]
        stored = read_batches(spark, path, _STORED_PRINTS, batch_id).where(F.col("recv_day").isin(days))
        fresh = fresh.join(stored.select("tick_id", "recv_day"), ["tick_id", "recv_day"], "left_anti")
    write_batch(unique_prints(fresh, "_symbol").drop("_symbol"), path, batch_id, ["recv_day"])
    return read_batches(spark, path, _STORED_PRINTS).where(F.col(BATCH) == batch_id)


def run_dedup_prints(spark: SparkSession, tables_dir: str, paths: StreamPaths,
                     max_files: int | None = None) -> DataFrame:
    """Store each print once, however late or often it is replayed."""
    prepare(spark)
    consume(stream_table(spark, tables_dir, "tick_prints", max_files),
            lambda batch, batch_id: store_new_prints(batch, batch_id, paths.output), paths.checkpoint)
    return read_batches(spark, paths.output, _STORED_PRINTS).select(*TICK_PRINTS.names)


def stream_dedup_prints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trade prints into a de-duplicated prints table; returns the table."""
    paths = StreamPaths.under(table_path_for(spark, tables_dir, "stream_dedup_prints"))
    return run_dedup_prints(spark, tables_dir, paths).select(
        "tick_id", "symbol", "ts", "seq", "price", "size", "recv_ts")


def partial_bars(prints: DataFrame, minutes: int = BAR_MINUTES) -> DataFrame:
    """What some prints contribute to their bars, in a form that can be merged."""
    edge = F.struct("ts", "seq", "price")
    return (prints.groupBy("symbol", F.window("ts", f"{minutes} minutes").alias("_w"))
            .agg(F.min(edge).alias("first"), F.max(edge).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
                 F.sum("size").alias("volume"))
            .select("symbol", F.col("_w.start").alias("bar_ts"), "first", "last", "high", "low", "volume"))


def merged_bars(partials: DataFrame) -> DataFrame:
    """OHLCV bars from all that prints contributed; ``last_ts`` is the time of a bar's last print."""
    return (partials.groupBy("symbol", "bar_ts")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.sum("volume").alias("volume"))
            .select("symbol", "bar_ts", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "volume",
                    F.col("last.ts").alias("last_ts")))


def run_tick_bars(spark: SparkSession, tables_dir: str, paths: StreamPaths, final: bool = True,
                  max_files: int | None = None, lateness: str = BAR_LATENESS) -> DataFrame:
    """The bars of all prints so far; without ``final``, those that have closed.

    Each batch stores what its new prints add to their bars, and the bars are merged from these rows
    when read.  So a late print corrects its bar at any time, and no run reads earlier prints again,
    apart from the ids of the days on which its own prints arrived.
    """
    prepare(spark)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = store_new_prints(batch, batch_id, paths.stored)
        write_batch(partial_bars(fresh.where(is_valid_price("price"))), paths.output, batch_id)

    consume(stream_table(spark, tables_dir, "tick_prints", max_files), on_batch, paths.checkpoint)
    bars = merged_bars(read_batches(spark, paths.output, _PARTIAL_BARS))
    if not final:
        newest_print = bars.agg(F.max("last_ts").alias("newest_print"))
        ahead = F.expr(f"bar_ts + INTERVAL {BAR_MINUTES} MINUTES + INTERVAL {lateness} <= newest_print")
        bars = bars.join(F.broadcast(newest_print), ahead)
    return bars.select(*BAR_COLUMNS)


def stream_tick_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream prints into 15-minute bars; late prints correct the bars they belong to."""
    paths = StreamPaths.under(table_path_for(spark, tables_dir, "stream_tick_bars"))
    return run_tick_bars(spark, tables_dir, paths)


def quote_prices_stream(polls: DataFrame) -> DataFrame:
    price, source = resolve_price()
    return polls.select("poll_id", "symbol", "ts", "seq", price.alias("price"), source.alias("source"))


def run_quote_prices(spark: SparkSession, tables_dir: str, paths: StreamPaths,
                     max_files: int | None = None) -> DataFrame:
    prepare(spark)
    prices = quote_prices_stream(stream_table(spark, tables_dir, "quote_polls", max_files))
    run_to_end(append_to_files(prices, paths))
    return spark.read.schema(prices.schema).parquet(paths.output)


def stream_quote_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream quote polls into a tick table of resolved prices (one row per poll)."""
    paths = StreamPaths.under(table_path_for(spark, tables_dir, "stream_quote_prices"))
    return run_quote_prices(spark, tables_dir, paths).select("poll_id", "symbol", "ts", "price", "source")


# ---------------------------------------------------------------- reference SQL

STREAM_DEDUP_PRINTS_SQL = "SELECT DISTINCT * FROM tick_prints"

STREAM_QUOTE_PRICES_SQL = """SELECT poll_id, symbol, ts,
  CASE WHEN isfinite(last_price) THEN last_price WHEN isfinite(market_price) THEN market_price
       WHEN isfinite(minute_close) THEN minute_close END AS price,
  CASE WHEN isfinite(last_price) THEN 'last_price' WHEN isfinite(market_price) THEN 'market_price'
       WHEN isfinite(minute_close) THEN 'minute_close' END AS source
FROM quote_polls"""
