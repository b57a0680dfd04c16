"""Input tables: one Parquet file (or folder) per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas

TABLE_SCHEMAS = {
    "watchlist": schemas.WATCHLIST,
    "tick_prints": schemas.TICK_PRINTS,
    "quote_polls": schemas.QUOTE_POLLS,
    "bar_history": schemas.BAR_HISTORY,
    "wide_lines": schemas.TEXT_LINES,
    "ledger_lines": schemas.TEXT_LINES,
    "position_docs": schemas.POSITION_DOCS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table: new Parquet files named ``<name>.parquet*``
    (or any file inside a ``<name>.parquet`` folder) arrive as micro-batches."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(folder) and files.getFileStatus(folder).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet*").parquet(tables_dir)
