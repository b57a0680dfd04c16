"""Open-position JSON documents: one JSON array of positions per file.

Each element carries ``Ticker``, ``BuyTime`` (ISO text without zone, UTC,
usually with microseconds), ``BuyPrice`` (number or null) and optionally
``ExpectedReturn``.  Bodies that are not a valid JSON array are quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION_ELEMENT = "struct<Ticker:string,BuyTime:string,BuyPrice:double,ExpectedReturn:double>"
POSITIONS_SCHEMA = f"array<{POSITION_ELEMENT}>"

POSITION_COLUMNS = ["doc_id", "pos", "symbol", "buy_ts", "buy_price", "expected_return"]


def _parsed(docs: DataFrame) -> DataFrame:
    # Inside an object, a lone element or text behind the array makes the whole body invalid.
    framed = F.concat(F.lit('{"rows":'), "body", F.lit("}"))
    return docs.withColumn("_arr", F.from_json(framed, f"struct<rows:{POSITIONS_SCHEMA}>")["rows"])


def strip_space(c):
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_positions(docs: DataFrame) -> DataFrame:
    """One row per array element: doc_id, 1-based pos, trimmed symbol, buy_ts (UTC,
    microseconds kept), buy_price and expected_return (NULL when absent)."""
    exploded = _parsed(docs).where(F.col("_arr").isNotNull()).select(
        "doc_id", F.posexplode("_arr").alias("_i", "_p"))
    return exploded.select(
        "doc_id",
        (F.col("_i") + 1).cast("int").alias("pos"),
        strip_space(F.col("_p.Ticker")).alias("symbol"),
        F.col("_p.BuyTime").try_cast("timestamp").alias("buy_ts"),
        F.col("_p.BuyPrice").alias("buy_price"),
        F.col("_p.ExpectedReturn").alias("expected_return"),
    )


def quarantined_positions(docs: DataFrame) -> DataFrame:
    """Documents whose body is not a valid JSON array of positions."""
    return _parsed(docs).where(F.col("_arr").isNull()).select("doc_id", "file_name")


def read_position_files(spark, path: str) -> DataFrame:
    """Position documents from JSON files on disk, one document per file."""
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")))
    return raw.withColumn("doc_id", F.xxhash64("file_name")).select("doc_id", "file_name", "body")
