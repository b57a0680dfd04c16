"""Explicit schemas of the input tables and of the tables the jobs produce."""

from pyspark.sql import types as T

WATCHLIST = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("added_ts", T.TimestampType()),
])

TICK_PRINTS = T.StructType([
    T.StructField("tick_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
])

QUOTE_POLLS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("market_price", T.DoubleType()),
    T.StructField("minute_close", T.DoubleType()),
])

BAR_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_ts", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

POSITION_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("body", T.StringType()),
])

BAR_COLUMNS = ["symbol", "bar_ts", "open", "high", "low", "close", "volume"]
FEATURE_COLUMNS = ["close", "ret", "sma_20", "momentum_5", "boll_width_30"]
