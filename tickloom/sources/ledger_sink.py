"""Append-once trade ledger sink.

A trade is identified by (symbol, buy_ts).  Appending anti-joins the new
trades against the ledger already on disk, so running the same job twice
appends nothing.  Parquet appends are not transactional: the anti-join makes a
retried run safe for a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_KEY = ["symbol", "buy_ts"]


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one entry (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and len(fs.listStatus(hpath)) > 0


def read_trades(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger table at ``path``, or None when it has not been written yet."""
    if not path_has_files(spark, path):
        return None
    return spark.read.parquet(path)


def append_trades(spark: SparkSession, trades: DataFrame, path: str) -> None:
    """Append the trades whose (symbol, buy_ts) is not yet in the ledger.

    New rows are de-duplicated on the key (a hash aggregate), then anti-joined
    with the stored ledger, whose file listing is fixed before the write starts.
    """
    fresh = trades.dropDuplicates(LEDGER_KEY)
    current = read_trades(spark, path)
    if current is not None:
        fresh = fresh.join(current.select(*LEDGER_KEY), LEDGER_KEY, "left_anti")
    fresh.write.mode("append").parquet(path)
