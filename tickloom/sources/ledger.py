"""Trade ledger CSV files in their three historical layouts.

The layout of a file is decided by its first line, with the carriage return
and the white space around each cell removed:

* ``recorded``   -- the ledger as it was kept by hand
* ``misaligned`` -- a seven-name header whose rows still hold the six recorded
  values in the recorded order (the header does not describe the rows)
* ``short``      -- symbol, entry time, exit time and profit only

Later non-blank lines are trades.  Times are UTC text ``yyyy-MM-dd HH:mm:ss``;
numbers may use exponent form.  Our own output always uses the ``trades``
column names, so it cannot be mistaken for the misaligned layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The three header lines, exactly as they appear after trimming each cell.
RECORDED_HEADER = "Stock,Entry Time,Exit Time,Buy Price,Sell Price,Profit/Loss"
MISALIGNED_HEADER = "Ticker,BuyTime,BuyPrice,SellTime,SellPrice,Profit,ExpectedReturn"
SHORT_HEADER = "Stock,Entry Time,Exit Time,Profit/Loss"

LEDGER_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

TRADE_COLUMNS = ["symbol", "buy_ts", "sell_ts", "buy_price", "sell_price", "logged_profit"]
READ_COLUMNS = ["file_name", "line_no", "layout", *TRADE_COLUMNS]
CONSOLIDATED_COLUMNS = [*TRADE_COLUMNS, "profit", "layout"]


def _cells(text):
    """Cells of a CSV line with the trailing carriage return and surrounding white space removed."""
    line = F.regexp_replace(text, "\r$", "")
    return F.transform(F.split(line, ","), lambda c: F.regexp_replace(c, r"^\s+|\s+$", ""))


def _layout(header_text):
    joined = F.array_join(_cells(header_text), ",")
    return (F.when(joined == RECORDED_HEADER, "recorded")
            .when(joined == MISALIGNED_HEADER, "misaligned")
            .when(joined == SHORT_HEADER, "short"))


def file_layouts(lines: DataFrame) -> DataFrame:
    """(file_name, layout) for every file whose first line is a known header."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", _layout(F.col("text")).alias("layout"))
            .where(F.col("layout").isNotNull()))


def _cell(cells, i):
    v = F.get(cells, i)
    return F.when(v != "", v)


def _num(cells, i):
    return _cell(cells, i).try_cast("double")


def _time(cells, i):
    return F.try_to_timestamp(_cell(cells, i), F.lit(LEDGER_TIME_PATTERN))


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Typed trade rows, one per non-blank line after the header of a known-layout file.

    Every line is kept, repeats included, with the profit as logged.
    """
    layouts = file_layouts(lines)
    body = (lines.where(F.col("line_no") > 1)
            .where(F.regexp_replace("text", r"^\s+|\s+$", "") != "")
            .withColumn("_cells", _cells(F.col("text"))))
    typed = body.join(layouts, "file_name", "inner")
    full = F.col("layout") != "short"
    c = F.col("_cells")
    return typed.select(
        "file_name", "line_no", "layout",
        _cell(c, 0).alias("symbol"),
        _time(c, 1).alias("buy_ts"),
        _time(c, 2).alias("sell_ts"),
        F.when(full, _num(c, 3)).alias("buy_price"),
        F.when(full, _num(c, 4)).alias("sell_price"),
        F.when(full, _num(c, 5)).otherwise(_num(c, 3)).alias("logged_profit"),
    )


def consolidate(trades: DataFrame) -> DataFrame:
    """One row per (symbol, buy_ts): the line with the greatest (file_name, line_no) wins.

    A hash-partitioned aggregate with map-side combine, so a trade repeated in
    many files never gathers its copies in one place; profit is recomputed
    from the prices (one share, long only, no fees).
    """
    order = F.struct("file_name", "line_no")
    keep = ["sell_ts", "buy_price", "sell_price", "logged_profit", "layout"]
    latest = trades.groupBy("symbol", "buy_ts").agg(
        F.max_by(F.struct(*keep), order).alias("_w"))
    out = latest.select("symbol", "buy_ts", *[F.col(f"_w.{k}").alias(k) for k in keep])
    return out.select(*TRADE_COLUMNS, (F.col("sell_price") - F.col("buy_price")).alias("profit"), "layout")


def read_ledger_files(spark, path: str) -> DataFrame:
    """Ledger lines from CSV files on disk: (file_name, line_no, text).

    Each file is read whole (ledgers are small, append-only files) so that
    line numbers are exact.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("_body")))
    lines = raw.select("file_name", F.posexplode(F.split("_body", "\n")).alias("_i", "text"))
    return lines.select("file_name", (F.col("_i") + 1).cast("int").alias("line_no"), "text")
