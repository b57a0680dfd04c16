"""Open-position jobs: parse position files, price entries and exits, close out.

Positions are priced against trade prints with the as-of operator
(:mod:`tickloom.operators.asof`), which never joins positions to all prints of
a symbol and splits a hot symbol's prints by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.formats import ledger_time_text
from tickloom.operators.asof import last_print_asof
from tickloom.plans.common import VALID_PRINTS_SQL, load_prices
from tickloom.session import table_path_for, use_utc
from tickloom.sources.positions import parse_positions, quarantined_positions

HOLD_SECONDS = 883
CLOSE_OUT_AS_OF = dt.datetime(2026, 3, 20, 0, 0, 0, tzinfo=dt.timezone.utc)


def load_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return parse_positions(read_table(spark, tables_dir, "position_docs"))


def hold_end(buy_ts, hold_seconds: int = HOLD_SECONDS):
    return F.col(buy_ts) + F.make_dt_interval(secs=F.lit(hold_seconds))


def read_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed open positions; files that are not valid JSON are listed in a quarantine table."""
    use_utc(spark)
    docs = read_table(spark, tables_dir, "position_docs")
    quarantined_positions(docs).write.mode("overwrite").parquet(
        table_path_for(spark, tables_dir, "position_quarantine"))
    return parse_positions(docs)


def format_trade_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position buy times as ledger text: UTC, whole seconds, fractions cut."""
    pos = load_positions(spark, tables_dir)
    return pos.select("doc_id", "pos", ledger_time_text("buy_ts").alias("buy_time"))


def entry_price_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position with the last valid print at or before its buy time, and the difference."""
    pos = load_positions(spark, tables_dir).select("doc_id", "pos", "symbol", "buy_ts", "buy_price")
    priced = last_print_asof(pos, load_prices(spark, tables_dir), "buy_ts")
    return priced.select("doc_id", "pos", "symbol", "buy_ts", "buy_price", "match_ts", "match_price",
                         (F.col("buy_price") - F.col("match_price")).alias("diff"))


def close_positions(positions: DataFrame, prints: DataFrame, as_of: dt.datetime | None,
                    hold_seconds: int = HOLD_SECONDS) -> DataFrame:
    """Positions with status: due ones (buy + hold <= as_of, or all when as_of is None)
    are closed at the last print at or before buy + hold; the rest stay open."""
    due_ts = hold_end("buy_ts", hold_seconds)
    is_due = F.lit(True) if as_of is None else due_ts <= F.lit(as_of).cast("timestamp")
    staged = positions.withColumn("_due_ts", due_ts).withColumn("_due", is_due)
    due = staged.where("_due")
    priced = last_print_asof(due, prints, "_due_ts", price_out="sell_price", ts_out="price_ts")
    closed = priced.select(*positions.columns, F.lit("closed").alias("status"),
                           F.col("_due_ts").alias("sell_ts"), "sell_price", "price_ts")
    still_open = staged.where(~F.col("_due") | F.col("_due").isNull()).select(
        *positions.columns, F.lit("open").alias("status"),
        F.lit(None).cast("timestamp").alias("sell_ts"), F.lit(None).cast("double").alias("sell_price"),
        F.lit(None).cast("timestamp").alias("price_ts"))
    out = closed.unionByName(still_open)
    return out.withColumn("profit", F.col("sell_price") - F.col("buy_price"))


def exit_price_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions due by 2026-03-20 00:00 UTC with their exit: the last print at or before buy + 883 s."""
    pos = load_positions(spark, tables_dir).select("doc_id", "pos", "symbol", "buy_ts", "buy_price")
    closed = close_positions(pos, load_prices(spark, tables_dir), CLOSE_OUT_AS_OF).where("status = 'closed'")
    return closed.select("doc_id", "pos", "symbol", "buy_ts", "sell_ts", "price_ts", "sell_price")


CLOSE_OUT_COLUMNS = ["doc_id", "pos", "symbol", "buy_ts", "buy_price", "expected_return",
                     "status", "sell_ts", "sell_price", "profit"]


def closed_out(spark: SparkSession, tables_dir: str, as_of=CLOSE_OUT_AS_OF) -> DataFrame:
    pos = load_positions(spark, tables_dir)
    return close_positions(pos, load_prices(spark, tables_dir), as_of).select(*CLOSE_OUT_COLUMNS)


def position_close_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close every position due by 2026-03-20 00:00 UTC at the last print 883 s after
    purchase; keep the others open.

    Side tables: unreadable position files are quarantined, closed trades are
    appended once to the trade ledger, and open positions are kept for the next run.
    """
    from tickloom.sources.ledger_sink import append_trades

    use_utc(spark)
    docs = read_table(spark, tables_dir, "position_docs")
    quarantined_positions(docs).write.mode("overwrite").parquet(
        table_path_for(spark, tables_dir, "position_quarantine"))
    result = closed_out(spark, tables_dir)
    path = table_path_for(spark, tables_dir, "close_out")
    result.write.mode("overwrite").parquet(path)
    back = spark.read.parquet(path)
    back.where("status = 'open'").write.mode("overwrite").parquet(
        table_path_for(spark, tables_dir, "open_positions"))
    append_trades(spark, back.where("status = 'closed'").select(
        "symbol", "buy_ts", "sell_ts", "buy_price", "sell_price", "profit", "expected_return"),
        table_path_for(spark, tables_dir, "closed_trades"))
    return back.select(*CLOSE_OUT_COLUMNS)


# ---------------------------------------------------------------- reference SQL

POSITIONS_SQL = r"""
pos AS (
  SELECT doc_id, pos::INTEGER AS pos, regexp_replace(e.Ticker, '^\s+|\s+$', '', 'g') AS symbol,
         (e.BuyTime::TIMESTAMP) AT TIME ZONE 'UTC' AS buy_ts, e.BuyPrice AS buy_price,
         e.ExpectedReturn AS expected_return
  FROM (SELECT doc_id, unnest(generate_series(1, len(arr))) AS pos, unnest(arr) AS e
        FROM (SELECT doc_id,
                     from_json(body, '[{"Ticker":"VARCHAR","BuyTime":"VARCHAR","BuyPrice":"DOUBLE","ExpectedReturn":"DOUBLE"}]') AS arr
              FROM position_docs
              WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END))
)"""

# Last valid print per (symbol, ts) by seq, so an ASOF join on ts is exact.
LAST_PRINT_PER_TIME_SQL = """
lp AS (SELECT symbol, ts, arg_max(price, seq) AS price FROM vp GROUP BY ALL)"""

READ_POSITIONS_SQL = f"WITH {POSITIONS_SQL} SELECT * FROM pos"

FORMAT_TRADE_TIMES_SQL = f"""WITH {POSITIONS_SQL}
SELECT doc_id, pos, strftime(buy_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS buy_time FROM pos"""

ENTRY_PRICE_ASOF_SQL = f"""WITH {POSITIONS_SQL}, {VALID_PRINTS_SQL}, {LAST_PRINT_PER_TIME_SQL}
SELECT p.doc_id, p.pos, p.symbol, p.buy_ts, p.buy_price, lp.ts AS match_ts, lp.price AS match_price,
       p.buy_price - lp.price AS diff
FROM pos p ASOF LEFT JOIN lp ON p.symbol = lp.symbol AND p.buy_ts >= lp.ts"""

EXIT_PRICE_ASOF_SQL = f"""WITH {POSITIONS_SQL}, {VALID_PRINTS_SQL}, {LAST_PRINT_PER_TIME_SQL},
due AS (SELECT *, buy_ts + INTERVAL 883 SECOND AS sell_ts FROM pos
        WHERE buy_ts + INTERVAL 883 SECOND <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
SELECT d.doc_id, d.pos, d.symbol, d.buy_ts, d.sell_ts, lp.ts AS price_ts, lp.price AS sell_price
FROM due d ASOF LEFT JOIN lp ON d.symbol = lp.symbol AND d.sell_ts >= lp.ts"""

POSITION_CLOSE_OUT_SQL = f"""WITH {POSITIONS_SQL}, {VALID_PRINTS_SQL}, {LAST_PRINT_PER_TIME_SQL},
staged AS (SELECT *, buy_ts + INTERVAL 883 SECOND AS due_ts,
                  buy_ts + INTERVAL 883 SECOND <= TIMESTAMPTZ '2026-03-20 00:00:00+00' AS is_due FROM pos),
closed AS (
  SELECT s.doc_id, s.pos, s.symbol, s.buy_ts, s.buy_price, s.expected_return, 'closed' AS status,
         s.due_ts AS sell_ts, lp.price AS sell_price, lp.price - s.buy_price AS profit
  FROM (SELECT * FROM staged WHERE is_due) s ASOF LEFT JOIN lp ON s.symbol = lp.symbol AND s.due_ts >= lp.ts)
SELECT * FROM closed
UNION ALL
SELECT doc_id, pos, symbol, buy_ts, buy_price, expected_return, 'open', NULL::TIMESTAMPTZ, NULL::DOUBLE, NULL::DOUBLE
FROM staged WHERE is_due IS NOT TRUE"""
