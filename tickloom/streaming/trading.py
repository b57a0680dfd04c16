"""Streams that pick, price and record trades.

* cycle picks: each batch of features ranks the cycles it touches again; a cycle is final once the
  newest one is ``lateness`` ahead.
* trade ledger and position close-out: trades are priced with the batch as-of operator.  Those that
  late rows can no longer change are entered once; the others are provisional until a later run.
* ledger ingest: each batch's files are parsed and merged with the previous
  version of the consolidated ledger into a new version folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import read_table, stream_table
from tickloom.functions.calendar import in_session
from tickloom.functions.prices import is_valid_price
from tickloom.operators.filters import drop_incomplete
from tickloom.plans.common import load_prices
from tickloom.plans.positions import HOLD_SECONDS, close_positions, hold_end
from tickloom.plans.ranking import price_picks
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.session import ensure_checkpoint_dir, table_path_for
from tickloom.sources.ledger import consolidate, parse_ledger_lines
from tickloom.sources.ledger_sink import path_has_files
from tickloom.sources.positions import parse_positions
from tickloom.streaming.common import (
    BATCH,
    StreamPaths,
    consume,
    newest,
    prepare,
    read_batches,
    run_to_end,
    write_batch,
)
from tickloom.streaming.features import run_bar_features
from tickloom.streaming.prints import run_dedup_prints

PICKS = 3
BAR_MINUTES = 15
CYCLE_LATENESS = "15 minutes"
PRINT_LATENESS = "2 days"
PICK_COLUMNS = ["cycle_ts", "symbol", "close", "score", "rank"]
_PICKS = "cycle_ts timestamp, symbol string, close double, score double, rank int"


def _cycle_of(bar_ts: str) -> Column:
    """A bar's cycle is the time at which it closes."""
    return F.col(bar_ts) + F.expr(f"INTERVAL {BAR_MINUTES} MINUTES")


def mean_reversion_score():
    return F.try_divide(F.col("sma_20"), F.col("close")) - F.lit(1.0)


def candidates(features: DataFrame, score=None) -> DataFrame:
    """Complete feature rows as (cycle_ts, symbol, close, score), in-session cycles only."""
    score = mean_reversion_score() if score is None else score
    rows = drop_incomplete(features, FEATURE_COLUMNS).select(
        _cycle_of("bar_ts").alias("cycle_ts"),
        "symbol", "close", score.alias("score"))
    finite = F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") != F.lit(float("inf")))
    return rows.where(finite & in_session("cycle_ts"))


def top_per_cycle(cands: DataFrame, k: int = PICKS) -> DataFrame:
    """Top k per cycle by score, ties by symbol; tasks drop all but k rows of a cycle before the shuffle."""
    place = Window.partitionBy("cycle_ts").orderBy(F.desc("score"), "symbol")
    return cands.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(*PICK_COLUMNS)


def run_cycle_picks(spark: SparkSession, features_path: str, paths: StreamPaths,
                    score=None, scorer=None, lateness: str = CYCLE_LATENESS) -> DataFrame:
    """Stream stored features into the picks of every cycle so far.

    A batch of features ranks the cycles it touches again, over all their stored features, and the
    newest ranking of a cycle counts.

    ``scorer`` (DataFrame -> DataFrame) may add the score column first, e.g. a
    fitted model's prediction; ``score`` is then the column expression to rank by.

    ``lateness`` (an interval such as "2 days") is how far the newest cycle must be ahead
    before a cycle is final.  Until then, bars that arrive in a later run still
    enter its ranking; bars that come after that are left out.
    """
    prepare(spark)
    scorer = scorer or (lambda df: df)
    if not path_has_files(spark, features_path):
        return read_batches(spark, paths.output, _PICKS).select(*PICK_COLUMNS)
    schema = spark.read.parquet(features_path).schema

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last = read_batches(spark, paths.output, _PICKS, batch_id).agg(F.max("cycle_ts")).first()[0]
        touched = batch.select("bar_ts").distinct().withColumn("cycle_ts", _cycle_of("bar_ts"))
        if last is not None:
            touched = touched.where(F.col("cycle_ts") > F.lit(last) - F.expr(f"INTERVAL {lateness}"))
        rows = spark.read.schema(schema).parquet(features_path).join(touched.select("bar_ts"), "bar_ts", "left_semi")
        rows = newest(rows, "symbol", "bar_ts") if BATCH in rows.columns else rows
        picks = top_per_cycle(candidates(scorer(rows), score))
        # A cycle that has lost its last candidate is stored without a symbol, so that it replaces earlier picks.
        write_batch(touched.select("cycle_ts").join(picks, "cycle_ts", "left").select(*PICK_COLUMNS), paths.output, batch_id)

    consume(spark.readStream.schema(schema).parquet(features_path), on_batch, paths.checkpoint)
    return newest(read_batches(spark, paths.output, _PICKS), "cycle_ts").where("symbol is not null").select(*PICK_COLUMNS)


def stream_cycle_picks(spark: SparkSession, tables_dir: str, lateness: str = CYCLE_LATENESS) -> DataFrame:
    """Stream bars -> indicators -> the top three scored symbols of each in-session cycle.

    A cycle waits ``lateness`` for late bars (see ``run_cycle_picks``).
    """
    root = table_path_for(spark, tables_dir, "stream_cycle_picks")
    feats = StreamPaths.under(root + "/features")
    run_bar_features(spark, tables_dir, feats)
    return run_cycle_picks(spark, feats.output, StreamPaths.under(root + "/picks"), lateness=lateness)


def stream_forest_picks(spark: SparkSession, tables_dir: str, lateness: str = CYCLE_LATENESS) -> DataFrame:
    """Stream bars -> indicators -> the latest fitted return forest's prediction for each
    new complete bar -> the top three predicted returns of each in-session cycle.

    The forest is the one the batch fit saved for these tables (fitted first if absent);
    a scheduled refit replaces it and the next run of the stream picks it up.  A cycle waits
    ``lateness`` for late bars (see ``run_cycle_picks``).
    """
    from pyspark.ml.regression import RandomForestRegressionModel

    from tickloom.operators.model import predict_returns, scoring_rows
    from tickloom.plans.model import fit_and_save

    model_path = table_path_for(spark, tables_dir, "return_forest")
    if not path_has_files(spark, model_path):
        fit_and_save(spark, tables_dir)
    model = RandomForestRegressionModel.load(model_path)

    def scorer(df: DataFrame) -> DataFrame:
        return predict_returns(model, scoring_rows(df))

    root = table_path_for(spark, tables_dir, "stream_forest_picks")
    feats = StreamPaths.under(root + "/features")
    run_bar_features(spark, tables_dir, feats)
    picks = run_cycle_picks(spark, feats.output, StreamPaths.under(root + "/picks"),
                            score=F.col("predicted_return"), scorer=scorer, lateness=lateness)
    return picks.select("cycle_ts", "symbol", "close", F.col("score").alias("predicted_return"), "rank")


# ------------------------------------------------------------------ closing trades

LEDGER_COLUMNS = ["symbol", "buy_ts", "buy_price", "expected_return", "sell_ts", "sell_price", "profit"]


def settle(spark: SparkSession, pending: DataFrame, price: Callable[[DataFrame], DataFrame], key: list[str], root: str,
           final: bool = True) -> DataFrame:
    """Price pending trades; those that nothing can change any more are entered once, for good.

    ``pending`` tells them by its column ``settled``.  The others are priced provisionally: each run
    replaces them, and ``final=False`` leaves them out of the result.
    """
    ensure_checkpoint_dir(spark)
    settled_path, open_path = f"{root}/settled", f"{root}/open"
    if path_has_files(spark, settled_path):
        pending = pending.join(spark.read.parquet(settled_path).select(*key), key, "left_anti")
    priced = price(pending).checkpoint()
    priced.where("settled").drop("settled").write.mode("append").parquet(settled_path)
    priced.where("not settled").drop("settled").write.mode("overwrite").parquet(open_path)
    entered = spark.read.parquet(settled_path)
    return entered.unionByName(spark.read.parquet(open_path)) if final else entered


def _is_past(due: Column, newest_ts: dt.datetime | None, lateness: str) -> Column:
    """Whether ``due`` lies so far back that late rows are no longer waited for."""
    return F.coalesce(due <= F.lit(newest_ts).cast("timestamp") - F.expr(f"INTERVAL {lateness}"), F.lit(False))


def run_trade_ledger(spark: SparkSession, picks: DataFrame, prints: DataFrame, root: str, hold_seconds: int = HOLD_SECONDS,
                     final: bool = True, lateness: str = CYCLE_LATENESS, print_lateness: str = PRINT_LATENESS) -> DataFrame:
    """The ledger of all picks so far.

    A trade is entered for good once its cycle is final (see ``run_cycle_picks``) and prints have
    arrived up to ``print_lateness`` after its sale.  Until then later picks and prints still change it.
    """
    last_cycle, last_print = picks.agg(F.max("cycle_ts")).first()[0], prints.agg(F.max("ts")).first()[0]
    sure = _is_past(F.col("cycle_ts"), last_cycle, lateness) & _is_past(hold_end("cycle_ts", hold_seconds), last_print, print_lateness)
    pending = picks.select("symbol", F.col("cycle_ts").alias("buy_ts"), F.col("score").alias("expected_return"), sure.alias("settled"))
    return settle(spark, pending, lambda rows: price_picks(rows, prints, hold_seconds, at_col="buy_ts").select(*LEDGER_COLUMNS, "settled"),
                  ["symbol", "buy_ts"], root, final)


def stream_trade_ledger(spark: SparkSession, tables_dir: str, lateness: str = CYCLE_LATENESS,
                        print_lateness: str = PRINT_LATENESS) -> DataFrame:
    """Streamed picks with the prices at their cycle and 883 seconds later, each trade once.

    ``lateness`` and ``print_lateness`` tell how long late bars and prints still change a trade.
    """
    root = table_path_for(spark, tables_dir, "stream_trade_ledger")
    feats = StreamPaths.under(root + "/features")
    run_bar_features(spark, tables_dir, feats)
    picks = run_cycle_picks(spark, feats.output, StreamPaths.under(root + "/picks"), lateness=lateness)
    ledger = run_trade_ledger(spark, picks, load_prices(spark, tables_dir), root + "/ledger", lateness=lateness, print_lateness=print_lateness)
    return ledger.select("symbol", "buy_ts", "buy_price", "expected_return", "sell_ts", "sell_price", "profit")


# ------------------------------------------------------------------ ledger ingest

def _latest_version(spark: SparkSession, root: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("v="))
    done = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/lines/_SUCCESS"))]
    return f"{root}/{done[-1]}" if done else None


def run_ledger_ingest(spark: SparkSession, tables_dir: str, root: str,
                      max_files: int | None = None) -> DataFrame:
    """Upsert each batch of ledger files into a versioned consolidated ledger."""
    prepare(spark)
    versions = f"{root}/versions"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ledger_lines(batch)
        prev = _latest_version(spark, versions)
        target = f"{versions}/v={batch_id:09d}"
        if prev == target:
            return
        rows = parsed
        if prev is not None:
            old = spark.read.parquet(prev + "/lines")
            rows = old.unionByName(parsed)
        # Keep the winning line of every trade: the merged table stays one row per trade.
        w = Window.partitionBy("symbol", "buy_ts").orderBy(F.desc("file_name"), F.desc("line_no"))
        winners = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
        winners.write.mode("overwrite").parquet(target + "/lines")

    src = stream_table(spark, tables_dir, "ledger_lines", max_files)
    q = (src.writeStream.foreachBatch(on_batch)
         .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    latest = _latest_version(spark, versions)
    return consolidate(spark.read.parquet(latest + "/lines"))


def stream_ledger_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest ledger files as they arrive into a consolidated ledger, each trade once."""
    root = table_path_for(spark, tables_dir, "stream_ledger_ingest")
    return run_ledger_ingest(spark, tables_dir, root)


# ------------------------------------------------------------------ positions

CLOSED_COLUMNS = ["doc_id", "pos", "symbol", "buy_ts", "buy_price", "sell_ts", "sell_price", "profit"]


def run_position_close_out(spark: SparkSession, tables_dir: str, prints: DataFrame, root: str,
                           hold_seconds: int = HOLD_SECONDS, final: bool = True,
                           max_files: int | None = None, print_lateness: str = PRINT_LATENESS) -> DataFrame:
    """All streamed positions so far, closed at the last print ``hold_seconds`` after purchase.

    A position is closed for good once prints have arrived up to ``print_lateness`` after its due
    time; until then later prints still change its price.
    """
    prepare(spark)
    path, schema = f"{root}/positions", parse_positions(read_table(spark, tables_dir, "position_docs")).schema
    consume(stream_table(spark, tables_dir, "position_docs", max_files),
            lambda batch, batch_id: write_batch(parse_positions(batch), path, batch_id), f"{root}/checkpoint")
    last_print = prints.agg(F.max("ts")).first()[0]
    positions = read_batches(spark, path, schema).drop(BATCH).dropDuplicates(["doc_id", "pos"])
    pending = positions.withColumn("settled", _is_past(hold_end("buy_ts", hold_seconds), last_print, print_lateness))
    return settle(spark, pending, lambda rows: close_positions(rows, prints, None, hold_seconds).select(*CLOSED_COLUMNS, "settled"),
                  ["doc_id", "pos"], root, final)


def stream_position_close_out(spark: SparkSession, tables_dir: str, print_lateness: str = PRINT_LATENESS) -> DataFrame:
    """Stream prints and position files; close each position at the last print 883 s after purchase.

    ``print_lateness`` tells how long late prints still change a closing price.
    """
    root = table_path_for(spark, tables_dir, "stream_position_close_out")
    prints = run_dedup_prints(spark, tables_dir, StreamPaths.under(root + "/prints")).where(is_valid_price("price"))
    return run_position_close_out(spark, tables_dir, prints, root + "/closed", print_lateness=print_lateness).select(*CLOSED_COLUMNS)


# ---------------------------------------------------------------- reference SQL

STREAM_CYCLE_PICKS_SQL_TEMPLATE = """WITH {first_bars}, {features},
cand AS (
  SELECT bar_ts + INTERVAL 15 MINUTE AS cycle_ts, symbol, "close", sma_20 / "close" - 1 AS score
  FROM feat
  WHERE "close" IS NOT NULL AND ret IS NOT NULL AND sma_20 IS NOT NULL AND momentum_5 IS NOT NULL
    AND boll_width_30 IS NOT NULL AND isfinite(sma_20 / "close" - 1)
    AND dayofweek((bar_ts + INTERVAL 15 MINUTE) AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
    AND ((bar_ts + INTERVAL 15 MINUTE) AT TIME ZONE 'America/New_York')::TIME
        BETWEEN TIME '09:30:00' AND TIME '16:00:00'),
picks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle_ts ORDER BY score DESC, symbol)::INTEGER AS rank
                 FROM cand) WHERE rank <= 3)"""


def _stream_sql(tail: str) -> str:
    from tickloom.plans.common import features_sql
    from tickloom.plans.features import FIRST_BARS_SQL

    return STREAM_CYCLE_PICKS_SQL_TEMPLATE.format(first_bars=FIRST_BARS_SQL, features=features_sql("fb")) + tail


STREAM_CYCLE_PICKS_SQL = _stream_sql("""
SELECT cycle_ts, symbol, "close", score, rank FROM picks""")

STREAM_TRADE_LEDGER_SQL = _stream_sql(""",
vp AS (
  SELECT tick_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(seq) AS seq, any_value(price) AS price
  FROM tick_prints WHERE price IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY tick_id),
lp AS (SELECT symbol, ts, arg_max(price, seq) AS price FROM vp GROUP BY ALL),
bought AS (
  SELECT p.symbol, p.cycle_ts AS buy_ts, lp.price AS buy_price, p.score AS expected_return,
         p.cycle_ts + INTERVAL 883 SECOND AS sell_ts
  FROM picks p ASOF LEFT JOIN lp ON p.symbol = lp.symbol AND p.cycle_ts >= lp.ts)
SELECT b.symbol, b.buy_ts, b.buy_price, b.expected_return, b.sell_ts,
       lp.price AS sell_price, lp.price - b.buy_price AS profit
FROM bought b ASOF LEFT JOIN lp ON b.symbol = lp.symbol AND b.sell_ts >= lp.ts""")


def _close_out_all_sql() -> str:
    from tickloom.plans.positions import LAST_PRINT_PER_TIME_SQL, POSITIONS_SQL
    from tickloom.plans.common import VALID_PRINTS_SQL

    return f"""WITH {POSITIONS_SQL}, {VALID_PRINTS_SQL}, {LAST_PRINT_PER_TIME_SQL},
due AS (SELECT *, buy_ts + INTERVAL 883 SECOND AS sell_ts FROM pos)
SELECT d.doc_id, d.pos, d.symbol, d.buy_ts, d.buy_price, d.sell_ts, lp.price AS sell_price,
       lp.price - d.buy_price AS profit
FROM due d ASOF LEFT JOIN lp ON d.symbol = lp.symbol AND d.sell_ts >= lp.ts"""


# Every position closed 883 s after purchase at the last valid print by then.
STREAM_POSITION_CLOSE_OUT_SQL = _close_out_all_sql()
