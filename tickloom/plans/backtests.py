"""Jobs that put the backtests and the model to the test: hindsight, needless features, daily results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.catalog import read_table
from tickloom.functions.calendar import in_session, ny_date
from tickloom.functions.prices import nan_to_null
from tickloom.operators import model as m
from tickloom.operators.indicators import BAND_BARS, add_features, forward
from tickloom.plans.common import CURRENT_BARS_SQL, features_sql, load_features, load_prices
from tickloom.plans.model import session_forest_trades
from tickloom.plans.ranking import CYCLE_TRADE_BACKTEST_SQL, PICKS_SQL, cycle_time, cycle_trade_backtest, price_picks, scored_candidates, session_picks
from tickloom.schemas import FEATURE_COLUMNS
from tickloom.session import ensure_checkpoint_dir, use_utc

TEST_DAYS = 5


# ---------------------------------------------------------------- picks without hindsight

def newest_known_bars(downloads: DataFrame) -> DataFrame:
    """For every session cycle the newest bar time of which any symbol's bar had been downloaded by then.

    Works on one row per bar time: a calendar, which doesn't grow with the symbols.
    """
    times = downloads.groupBy("bar_ts").agg(F.min("fetched_ts").alias("_first")).withColumn("cycle_ts", cycle_time())
    known = times.select(F.greatest("cycle_ts", "_first").alias("_at"), F.lit(0).alias("_kind"), "bar_ts")
    asked = times.where(in_session("cycle_ts")).select(F.col("cycle_ts").alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("timestamp").alias("bar_ts"))
    so_far = Window.orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (known.unionByName(asked).withColumn("bar_ts", F.max("bar_ts").over(so_far))
            .where("_kind = 1 and bar_ts is not null").select(F.col("_at").alias("cycle_ts"), "bar_ts"))


def known_candidates(downloads: DataFrame) -> DataFrame:
    """Scored bars (cycle_ts, symbol, known_bar_ts, score) of every session cycle, from what was known at that cycle.

    A symbol's features need its last 30 known bars.  These are looked for among its last 32 bars; where
    more than two of them came late, the search goes on with twice as many, until all bars are covered.
    """
    spark = downloads.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = downloads.select(
        "symbol", "bar_ts", "fetched_ts", nan_to_null("close").alias("close"),
        F.dense_rank().over(Window.partitionBy("symbol").orderBy("bar_ts")).alias("n")).checkpoint()
    asked = (numbered.join(newest_known_bars(downloads), "bar_ts").where("fetched_ts <= cycle_ts")
             .select("cycle_ts", "symbol", F.col("bar_ts").alias("newest"), F.col("n").alias("last_n")).distinct().checkpoint())
    found, back = None, BAND_BARS + 2
    while not asked.isEmpty():
        places = asked.withColumn("n", F.explode(F.sequence(F.greatest(F.lit(1), F.col("last_n") - back + 1), "last_n")))
        bars = (places.join(numbered, ["symbol", "n"]).where("fetched_ts <= cycle_ts")
                .groupBy("cycle_ts", "symbol", "newest", "last_n", "bar_ts").agg(F.max_by("close", "fetched_ts").alias("close"))
                .select(F.struct("cycle_ts", "symbol", "newest", "last_n").alias("symbol"), "bar_ts", "close"))
        feats = (add_features(bars, with_forward=False)
                 .withColumn("bars", F.row_number().over(Window.partitionBy("symbol").orderBy("bar_ts")))
                 .where("bar_ts = symbol.newest").checkpoint())
        settled = (F.col("bars") >= BAND_BARS) | (F.col("symbol.last_n") <= back)
        part = scored_candidates(feats.where(settled)).select("symbol.cycle_ts", "symbol.symbol", F.col("bar_ts").alias("known_bar_ts"), "score")
        found = part if found is None else found.unionByName(part)
        asked, back = feats.where(~settled).select("symbol.*"), 2 * back
    return spark.createDataFrame([], "cycle_ts timestamp, symbol string, known_bar_ts timestamp, score double") if found is None else found


def hindsight_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cycle's picks with and without knowledge of later downloads, side by side with their profit."""
    use_utc(spark)
    known = session_picks(known_candidates(read_table(spark, tables_dir, "bar_history")))
    later = session_picks(scored_candidates(load_features(spark, tables_dir)))
    picks = known.select("cycle_ts", "symbol", F.col("rank").alias("known_rank"), "known_bar_ts").join(
        later.select("cycle_ts", "symbol", F.col("rank").alias("hindsight_rank")), ["cycle_ts", "symbol"], "full_outer")
    return price_picks(picks, load_prices(spark, tables_dir)).select(
        "cycle_ts", "symbol", "known_rank", "hindsight_rank", "known_bar_ts", "profit")


# ---------------------------------------------------------------- needless features

def split_by_day(features: DataFrame, test_days: int = TEST_DAYS) -> tuple[DataFrame, DataFrame]:
    """Complete rows before the last ``test_days`` trading dates, and those on them.

    Rows whose label comes from the test dates are in neither part.
    """
    dated = features.withColumn("_day", ny_date("bar_ts")).withColumn("_label_day", ny_date(forward("bar_ts")))
    # One row: the first of the last few dates.
    first = dated.select("_day").distinct().orderBy(F.desc("_day")).limit(test_days).agg(F.min("_day").alias("_first"))
    rows = m.training_rows(dated.join(F.broadcast(first)))
    return rows.where("_label_day < _first"), rows.where("_day >= _first")


def ablation(features: DataFrame, test_days: int = TEST_DAYS, num_trees: int = m.NUM_TREES) -> DataFrame:
    """Errors on the last trading dates of forests fitted before them: with all features, and without each one.

    The forests are fitted side by side, as separate Spark jobs.  Without training rows the errors are null.
    """
    ensure_checkpoint_dir(features.sparkSession)
    train, test = (part.checkpoint() for part in split_by_day(features, test_days))
    rows, mean = train.agg(F.count("*"), F.avg(m.LABEL)).first()
    baseline = F.avg(F.pow(F.col(m.LABEL) - F.lit(mean).cast("double"), 2))

    def errors(dropped: str) -> DataFrame:
        columns = [c for c in FEATURE_COLUMNS if c != dropped]
        if rows:
            model = m.fit_forest(train, num_trees=num_trees, columns=columns)
            scored = m.predict_returns(model, test, columns=columns)
        else:
            scored = test.withColumn("predicted_return", F.lit(None).cast("double"))
        return scored.agg(F.lit(dropped).alias("dropped"), F.lit(rows).cast("long").alias("train_rows"), F.count("*").alias("test_rows"),
                          F.avg(F.pow(F.col(m.LABEL) - F.col("predicted_return"), 2)).alias("test_mse"), baseline.alias("baseline_mse"))

    with ThreadPoolExecutor(len(FEATURE_COLUMNS) + 1) as pool:
        first, *others = pool.map(errors, ["none", *FEATURE_COLUMNS])
    for other in others:
        first = first.unionByName(other)
    return first


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features the forest needs: its error on unseen sessions without each of them."""
    return ablation(load_features(spark, tables_dir))


# ---------------------------------------------------------------- daily results

def daily_results(trades: DataFrame, prefix: str) -> DataFrame:
    """Trades, profit, hit rate and turnover of every New York date, in columns that begin with ``prefix``."""
    hit = F.when(F.col("profit").isNotNull(), (F.col("profit") > 1e-9).cast("int"))
    turnover = F.when(F.coalesce("buy_price", "sell_price").isNotNull(), F.coalesce("buy_price", F.lit(0.0)) + F.coalesce("sell_price", F.lit(0.0)))
    return trades.groupBy(ny_date("cycle_ts").alias("day")).agg(
        F.count("*").alias(f"{prefix}_trades"), F.sum("profit").alias(f"{prefix}_profit"),
        F.avg(hit).alias(f"{prefix}_hit_rate"), F.sum(turnover).alias(f"{prefix}_turnover"))


def session_backtest_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trades of the rule and of the forest refitted every session, compared day by day."""
    rule = daily_results(cycle_trade_backtest(spark, tables_dir), "rule")
    forest = daily_results(session_forest_trades(spark, tables_dir), "forest")
    return rule.join(forest, "day", "full_outer").na.fill(0, ["rule_trades", "forest_trades"])


# ---------------------------------------------------------------- reference SQL

HINDSIGHT_BACKTEST_SQL = f"""{PICKS_SQL},
cycles AS (SELECT DISTINCT cycle_ts FROM (SELECT bar_ts + INTERVAL 15 MINUTE AS cycle_ts FROM bar_history)
           WHERE isodow(cycle_ts AT TIME ZONE 'America/New_York') < 6
             AND (cycle_ts AT TIME ZONE 'America/New_York')::TIME BETWEEN TIME '09:30' AND TIME '16:00'),
then_known AS (
  SELECT {{'cycle_ts': cycle_ts, 'symbol': symbol}} AS symbol, bar_ts, "open", high, low, CASE WHEN NOT isnan("close") THEN "close" END AS "close", volume
  FROM cycles JOIN bar_history ON bar_ts + INTERVAL 15 MINUTE <= cycle_ts AND fetched_ts <= cycle_ts
  QUALIFY row_number() OVER (PARTITION BY cycle_ts, symbol, bar_ts ORDER BY fetched_ts DESC) = 1),
{features_sql('then_known', 'then_feat')},
newest AS (SELECT *, max(bar_ts) OVER (PARTITION BY symbol.cycle_ts) AS latest FROM then_feat),
then_picks AS (
  SELECT symbol.cycle_ts AS cycle_ts, symbol.symbol AS symbol, bar_ts AS known_bar_ts,
         row_number() OVER (PARTITION BY symbol.cycle_ts ORDER BY sma_20 / "close" DESC, symbol.symbol)::INTEGER AS known_rank
  FROM newest WHERE bar_ts = latest AND isfinite(sma_20 / "close") AND isfinite(ret) AND isfinite(momentum_5) AND isfinite(boll_width_30)
  QUALIFY known_rank <= 3),
both_picks AS (SELECT cycle_ts, symbol, known_rank, picks.rank AS hindsight_rank, known_bar_ts FROM then_picks FULL JOIN picks USING (cycle_ts, symbol)),
entered AS (SELECT b.*, lp.price AS buy_price, b.cycle_ts + INTERVAL 883 SECOND AS sell_ts
            FROM both_picks b ASOF LEFT JOIN lp ON b.symbol = lp.symbol AND b.cycle_ts >= lp.ts)
SELECT e.cycle_ts, e.symbol, known_rank, hindsight_rank, known_bar_ts, lp.price - buy_price AS profit
FROM entered e ASOF LEFT JOIN lp ON e.symbol = lp.symbol AND e.sell_ts >= lp.ts"""

# Row counts and the error of the mean label, which are the same for every forest.
ABLATION_SPLIT_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()},
d AS (SELECT *, (bar_ts AT TIME ZONE 'America/New_York')::DATE AS day,
             (lead(bar_ts) OVER (PARTITION BY symbol ORDER BY bar_ts) AT TIME ZONE 'America/New_York')::DATE AS label_day FROM feat),
t AS (SELECT min(day) AS first_day FROM (SELECT DISTINCT day FROM d ORDER BY day DESC LIMIT 5)),
c AS (SELECT * FROM d, t WHERE isfinite("close") AND isfinite(ret) AND isfinite(sma_20) AND isfinite(momentum_5) AND isfinite(boll_width_30) AND isfinite(fwd_ret)),
b AS (SELECT count(*) AS train_rows, avg(fwd_ret) AS mean FROM c WHERE label_day < first_day)
SELECT any_value(train_rows)::BIGINT AS train_rows, count(*)::BIGINT AS test_rows, avg((fwd_ret - mean) ** 2) AS baseline_mse
FROM c, b WHERE day >= first_day"""

# Trades of the rule, day by day.
RULE_RESULTS_SQL = f"""WITH trades AS ({CYCLE_TRADE_BACKTEST_SQL})
SELECT (cycle_ts AT TIME ZONE 'America/New_York')::DATE AS day, count(*)::BIGINT AS rule_trades, sum(profit) AS rule_profit,
       avg((profit > 1e-9)::INTEGER) AS rule_hit_rate, sum(coalesce(buy_price, 0) + coalesce(sell_price, 0)) AS rule_turnover
FROM trades GROUP BY 1"""
