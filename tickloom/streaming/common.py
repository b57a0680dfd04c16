"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.session import use_utc
from tickloom.sources.ledger_sink import path_has_files


BATCH = "batch_id"


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output table, its checkpoint and what it remembers of its input."""

    output: str
    checkpoint: str
    stored: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(output=f"{root}/output", checkpoint=f"{root}/checkpoint", stored=f"{root}/stored")


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Store the rows of one micro-batch in its own folder; a batch that is run again replaces it."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/{BATCH}={batch_id:09d}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str, before: int | None = None) -> DataFrame:
    """All stored rows with their ``batch_id``, or those of batches before ``before``; empty if there are none."""
    known = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType([*known.fields, StructField(BATCH, LongType())])
    if not path_has_files(spark, path):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(full).parquet(path)
    return rows if before is None else rows.where(F.col(BATCH) < before)


def newest(rows: DataFrame, *key: str) -> DataFrame:
    """Of rows that share ``key``, those of the newest batch: later batches replace earlier ones."""
    last = F.max(BATCH).over(Window.partitionBy(*key))
    return rows.withColumn("_last", last).where(F.col(BATCH) == F.col("_last")).drop("_last", BATCH)


def consume(source: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand all available micro-batches of a stream to ``on_batch`` and wait for the end."""
    run_to_end(source.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def prepare(spark: SparkSession) -> None:
    """Session settings for stateful streams: UTC times, RocksDB state (large state
    spills to local disk and is snapshotted to the checkpoint)."""
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Block until an ``availableNow`` query has consumed its input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_to_files(df: DataFrame, paths: StreamPaths, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Start an exactly-once file sink in append mode, processing what is available."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", paths.checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(paths.output)
