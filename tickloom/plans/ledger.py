"""Trade ledger jobs: read all layouts, consolidate, audit, summarise, export, append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.formats import double_text, ledger_time_text
from tickloom.session import table_path_for, use_utc
from tickloom.sources.ledger import CONSOLIDATED_COLUMNS, consolidate, parse_ledger_lines
from tickloom.sources.ledger_sink import LEDGER_KEY, path_has_files

PROFIT_TOLERANCE = 1e-9
EXPORT_HEADER = ["Ticker", "BuyTime", "BuyPrice", "SellTime", "SellPrice", "Profit", "ExpectedReturn"]


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade line of every known-layout ledger file, typed, repeats kept."""
    use_utc(spark)
    return parse_ledger_lines(read_table(spark, tables_dir, "ledger_lines"))


def consolidated_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (symbol, buy_ts), the latest line winning, profit recomputed."""
    return consolidate(read_ledger(spark, tables_dir))


def ledger_consolidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidate every ledger file and write the consolidated ledger table."""
    path = table_path_for(spark, tables_dir, "consolidated_ledger")
    consolidated_ledger(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*CONSOLIDATED_COLUMNS)


def trade_profit_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades with both prices: recomputed profit against the logged one."""
    led = consolidated_ledger(spark, tables_dir).where(
        F.col("buy_price").isNotNull() & F.col("sell_price").isNotNull())
    diff = F.col("logged_profit") - F.col("profit")
    return led.select("symbol", "buy_ts", "buy_price", "sell_price", "logged_profit", "profit",
                      diff.alias("diff"), (F.abs(diff) > PROFIT_TOLERANCE).alias("mismatch"))


def ledger_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of purchase: trades, cycles, symbols, logged and recomputed profit,
    wins/losses/flat, and the median hold in seconds.

    The median is exact; a day holds at most (cycles per day x picks) trades.
    """
    led = consolidated_ledger(spark, tables_dir)
    p = F.col("profit")
    hold = (F.unix_micros("sell_ts") - F.unix_micros("buy_ts")) / F.lit(1_000_000.0)
    out = led.groupBy(F.to_date("buy_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_distinct("buy_ts").alias("cycles"),
        F.count_distinct("symbol").alias("symbols"),
        F.sum("logged_profit").alias("logged_profit"),
        F.sum(p).alias("profit"),
        F.count(F.when(p > PROFIT_TOLERANCE, 1)).alias("wins"),
        F.count(F.when(p < -PROFIT_TOLERANCE, 1)).alias("losses"),
        F.count(F.when(F.abs(p) <= PROFIT_TOLERANCE, 1)).alias("flat"),
        F.median(hold).alias("median_hold_s"),
    )
    return out


def export_rows(ledger: DataFrame) -> DataFrame:
    """The seven aligned text columns of the ledger writer; NULL is an empty field."""
    return ledger.select(
        F.coalesce(F.col("symbol"), F.lit("")).alias("Ticker"),
        F.coalesce(ledger_time_text("buy_ts"), F.lit("")).alias("BuyTime"),
        double_text("buy_price").alias("BuyPrice"),
        F.coalesce(ledger_time_text("sell_ts"), F.lit("")).alias("SellTime"),
        double_text("sell_price").alias("SellPrice"),
        double_text(F.col("sell_price") - F.col("buy_price")).alias("Profit"),
        F.lit("").alias("ExpectedReturn"),
    )


def append_csv(rows: DataFrame, path: str, mode: str, with_header: bool) -> None:
    """Write text ``rows`` as CSV parts that read as one file when joined in name order.

    With a header, a global sort puts it first in the first part.
    """
    lines = rows.select(F.lit(1).alias("_k"), F.concat_ws(",", *rows.columns).alias("value"))
    if with_header:
        head = rows.sparkSession.createDataFrame([(0, ",".join(rows.columns))], "_k int, value string")
        lines = head.unionByName(lines).orderBy("_k", "value")
    lines.select("value").write.mode(mode).text(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The rows of such a file as text, without its one header line."""
    rows = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).csv(path)
    header = F.lit(True)
    for c in columns:
        header = header & F.col(c).eqNullSafe(F.lit(c))
    return rows.where(~header)


def ledger_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the consolidated ledger in the seven aligned columns (one text field each)
    and write it as one CSV with the seven-column header."""
    path = table_path_for(spark, tables_dir, "ledger_export")
    append_csv(export_rows(consolidated_ledger(spark, tables_dir)).toDF(*EXPORT_HEADER), path, "overwrite", True)
    return read_csv(spark, path, EXPORT_HEADER).na.fill("")


MERGED_COLUMNS = {"symbol": "string", "buy_ts": "timestamp", "sell_ts": "timestamp", "buy_price": "double",
                  "sell_price": "double", "profit": "double", "source": "string"}


def merge_into_ledger(spark: SparkSession, path: str, recorded: DataFrame, closed: DataFrame) -> DataFrame:
    """Append new and corrected trades to the CSV ledger at ``path`` and return the whole ledger.

    ``recorded`` trades win over ``closed`` ones of the same symbol and buy time.  Lines are only ever
    appended: a correction is a further line with a higher ``merge`` number, and the highest one
    counts.  A closed trade never replaces a line.  A new ledger gets a header line; a second run
    with the same trades appends nothing.
    """
    columns, types = [*MERGED_COLUMNS, "merge"], MERGED_COLUMNS | {"merge": "int"}
    known = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in LEDGER_KEY]

    def stored() -> DataFrame:
        lines = read_csv(spark, path, columns).select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
        last = F.row_number().over(Window.partitionBy(*LEDGER_KEY).orderBy(F.desc("merge")))
        return lines.withColumn("_nth", last).where("_nth = 1").drop("_nth")

    recorded = recorded.withColumn("source", F.lit("ledger")).select(*MERGED_COLUMNS)
    closed = closed.withColumn("source", F.lit("new")).select(*MERGED_COLUMNS).dropDuplicates(LEDGER_KEY)
    keys = recorded.select(*[F.col(k).alias(f"known_{k}") for k in LEDGER_KEY])
    trades = recorded.unionByName(closed.join(keys, known, "left_anti"))
    new_ledger, merge = not path_has_files(spark, path), 1
    if not new_ledger:
        merge += stored().agg(F.coalesce(F.max("merge"), F.lit(0))).first()[0]
        old = stored().select(*[F.col(c).alias(f"known_{c}") for c in columns])
        same = F.struct(*MERGED_COLUMNS).eqNullSafe(F.struct(*[F.col(f"known_{c}").alias(c) for c in MERGED_COLUMNS]))
        changed = F.col("known_merge").isNull() | (F.col("source") == "ledger") & ~same
        trades = trades.join(old, known, "left").where(changed)
    text = trades.withColumn("merge", F.lit(merge)).select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])
    append_csv(text, path, "append", new_ledger)
    return stored().select(*MERGED_COLUMNS)


def ledger_append_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the trades of all ledger files and the closed positions into one CSV ledger in which
    each (symbol, buy_ts) appears once, however often the job runs."""
    from tickloom.plans.positions import closed_out

    use_utc(spark)
    return merge_into_ledger(spark, table_path_for(spark, tables_dir, "trade_ledger_csv"), consolidated_ledger(spark, tables_dir),
                             closed_out(spark, tables_dir).where("status = 'closed'"))


# ---------------------------------------------------------------- reference SQL

LEDGER_LINES_SQL = r"""
ll AS (SELECT file_name, line_no, regexp_replace(text, chr(13) || '$', '') AS t FROM ledger_lines),
hdr AS (
  SELECT file_name,
         CASE array_to_string(list_transform(string_split(t, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), ',')
           WHEN 'Stock,Entry Time,Exit Time,Buy Price,Sell Price,Profit/Loss' THEN 'recorded'
           WHEN 'Ticker,BuyTime,BuyPrice,SellTime,SellPrice,Profit,ExpectedReturn' THEN 'misaligned'
           WHEN 'Stock,Entry Time,Exit Time,Profit/Loss' THEN 'short' END AS layout
  FROM ll WHERE line_no = 1),
body AS (
  SELECT l.file_name, l.line_no, h.layout,
         list_transform(string_split(l.t, ','), lambda c: nullif(regexp_replace(c, '^\s+|\s+$', '', 'g'), '')) AS c
  FROM ll l JOIN hdr h USING (file_name)
  WHERE h.layout IS NOT NULL AND l.line_no > 1 AND regexp_replace(l.t, '^\s+|\s+$', '', 'g') <> ''),
rl AS (
  SELECT file_name, line_no, layout, c[1] AS symbol,
         try_strptime(c[2], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' AS buy_ts,
         try_strptime(c[3], '%Y-%m-%d %H:%M:%S')::TIMESTAMP AT TIME ZONE 'UTC' AS sell_ts,
         CASE WHEN layout <> 'short' THEN TRY_CAST(c[4] AS DOUBLE) END AS buy_price,
         CASE WHEN layout <> 'short' THEN TRY_CAST(c[5] AS DOUBLE) END AS sell_price,
         CASE WHEN layout <> 'short' THEN TRY_CAST(c[6] AS DOUBLE) ELSE TRY_CAST(c[4] AS DOUBLE) END AS logged_profit
  FROM body),
cons AS (
  SELECT symbol, buy_ts, sell_ts, buy_price, sell_price, logged_profit, sell_price - buy_price AS profit, layout
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, buy_ts ORDER BY file_name DESC, line_no DESC) AS rn FROM rl)
  WHERE rn = 1)"""

READ_LEDGER_SQL = f"""WITH {LEDGER_LINES_SQL}
SELECT file_name, line_no, layout, symbol, buy_ts, sell_ts, buy_price, sell_price, logged_profit FROM rl"""

LEDGER_CONSOLIDATE_SQL = f"WITH {LEDGER_LINES_SQL} SELECT * FROM cons"

TRADE_PROFIT_AUDIT_SQL = f"""WITH {LEDGER_LINES_SQL}
SELECT symbol, buy_ts, buy_price, sell_price, logged_profit, profit, logged_profit - profit AS diff,
       abs(logged_profit - profit) > 1e-9 AS mismatch
FROM cons WHERE buy_price IS NOT NULL AND sell_price IS NOT NULL"""

LEDGER_DAILY_SUMMARY_SQL = f"""WITH {LEDGER_LINES_SQL}
SELECT (buy_ts AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS trades,
       count(DISTINCT buy_ts)::BIGINT AS cycles, count(DISTINCT symbol)::BIGINT AS symbols,
       sum(logged_profit) AS logged_profit, sum(profit) AS profit,
       count(*) FILTER (WHERE profit > 1e-9)::BIGINT AS wins,
       count(*) FILTER (WHERE profit < -1e-9)::BIGINT AS losses,
       count(*) FILTER (WHERE abs(profit) <= 1e-9)::BIGINT AS flat,
       median(epoch(sell_ts) - epoch(buy_ts)) AS median_hold_s
FROM cons GROUP BY 1"""
