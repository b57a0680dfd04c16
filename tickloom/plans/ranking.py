"""Ranking and backtest jobs driven by the deterministic score ``sma_20 / close - 1``.

The score stands in for the model where results must be exact; every operator
here accepts any score column, so the forest's prediction plugs into the same
plans (see :mod:`tickloom.plans.model`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.calendar import in_session
from tickloom.operators.asof import last_print_asof, prices_by_minute
from tickloom.operators.ranking import top_k, top_k_per_group
from tickloom.plans.common import CURRENT_BARS_SQL, features_sql, load_features, load_prices
from tickloom.plans.features import newest_complete_rows
from tickloom.plans.positions import HOLD_SECONDS, hold_end
from tickloom.operators.filters import drop_incomplete
from tickloom.schemas import FEATURE_COLUMNS

PICKS = 3
BAR_MINUTES = 15


def mean_reversion_score():
    """Deterministic score: how far the 20-bar average sits above the close."""
    return F.try_divide(F.col("sma_20"), F.col("close")) - F.lit(1.0)


def cycle_time(bar_ts: str = "bar_ts"):
    """A bar's cycle: the instant its close is known (bar start + 15 minutes)."""
    return F.col(bar_ts) + F.expr(f"INTERVAL {BAR_MINUTES} MINUTES")


def scored_candidates(feats: DataFrame) -> DataFrame:
    """Bars with all five features present, their cycle and score."""
    return (drop_incomplete(feats, FEATURE_COLUMNS)
            .select("symbol", "bar_ts", "close", cycle_time().alias("cycle_ts"),
                    mean_reversion_score().alias("score")))


def top_k_picks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best scores among each symbol's newest complete feature row."""
    newest = newest_complete_rows(load_features(spark, tables_dir))
    scored = newest.select("symbol", "bar_ts", "close", mean_reversion_score().alias("score"))
    out = top_k(scored, "score", PICKS).select("symbol", "bar_ts", "close", "score", "rank")
    return out


def top_k_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every cycle (in or out of session), the three best-scored symbols."""
    cand = scored_candidates(load_features(spark, tables_dir))
    out = top_k_per_group(cand, "cycle_ts", "score", PICKS)
    return out.select("cycle_ts", "symbol", "close", "score", "rank")


def price_picks(picks: DataFrame, prints: DataFrame, hold_seconds: int = HOLD_SECONDS,
                at_col: str = "cycle_ts") -> DataFrame:
    """Buy each pick at the last print at or before ``at_col``, sell at the last print at
    or before ``at_col`` + hold; profit is one share, long, no fees.

    Both legs go through one as-of lookup (one pass over the prints), then
    are put side by side again per pick.
    """
    key = picks.columns
    legs = (picks.withColumn("_leg", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("_at", F.when(F.col("_leg") == 0, F.col(at_col))
                        .otherwise(hold_end(at_col, hold_seconds))))
    priced = last_print_asof(legs, prints, "_at", price_out="_price", ts_out="_match_ts")
    both = priced.groupBy(*key).agg(
        F.max(F.when(F.col("_leg") == 0, F.col("_price"))).alias("buy_price"),
        F.max(F.when(F.col("_leg") == 1, F.col("_at"))).alias("sell_ts"),
        F.max(F.when(F.col("_leg") == 1, F.col("_price"))).alias("sell_price"))
    return both.withColumn("profit", F.col("sell_price") - F.col("buy_price"))


def signals_to_trades(scored: DataFrame, prints: DataFrame, as_of=None, k: int = PICKS,
                      hold_seconds: int = HOLD_SECONDS, score: str = "score") -> DataFrame:
    """Every session cycle's top-k picks of any score column, priced at the cycle and
    ``hold_seconds`` later.  With ``as_of``, only picks whose exit is due by then are
    priced; the rest are returned with status ``open`` and no exit.

    ``scored`` holds ``cycle_ts, symbol`` and the score; one lazy plan, no clock.
    """
    cands = scored.withColumnRenamed(score, "score") if score != "score" else scored
    picks = session_picks(cands, k).select("cycle_ts", "symbol", "rank", "score")
    if as_of is None:
        return price_picks(picks, prints, hold_seconds).withColumn("status", F.lit("closed"))
    due = hold_end("cycle_ts", hold_seconds) <= F.lit(as_of).cast("timestamp")
    closed = price_picks(picks.where(due), prints, hold_seconds).withColumn("status", F.lit("closed"))
    still_open = picks.where(~due).select(
        *picks.columns, F.lit(None).cast("double").alias("buy_price"),
        F.lit(None).cast("timestamp").alias("sell_ts"), F.lit(None).cast("double").alias("sell_price"),
        F.lit(None).cast("double").alias("profit"), F.lit("open").alias("status"))
    return closed.unionByName(still_open)


def session_picks(cand: DataFrame, k: int = PICKS) -> DataFrame:
    """Top-k picks of each cycle that falls inside the regular session."""
    return top_k_per_group(cand.where(in_session("cycle_ts")), "cycle_ts", "score", k)


def cycle_trade_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session cycle's three best-scored symbols, priced from prints 883 s apart."""
    picks = session_picks(scored_candidates(load_features(spark, tables_dir)))
    priced = price_picks(picks.select("cycle_ts", "symbol", "rank", "score"),
                         load_prices(spark, tables_dir))
    out = priced.select("cycle_ts", "symbol", "rank", "score", "buy_price", "sell_ts", "sell_price", "profit")
    return out


LONGEST_HOLD_MINUTES = 60


def hold_profits(picks: DataFrame, prints: DataFrame, minutes: int = LONGEST_HOLD_MINUTES) -> DataFrame:
    """What picks (cycle_ts, symbol) would have earned together after each minute of holding.

    Each pick is looked up once, when it is bought; from there its price is followed minute by minute.
    Picks without a purchase price don't count.
    """
    bought = last_print_asof(picks.select("cycle_ts", "symbol"), prints, "cycle_ts", price_out="buy_price").where("buy_price is not null")
    held = prices_by_minute(bought, prints, "cycle_ts", "buy_price", minutes, minute_out="hold_minutes")
    profit = F.col("price") - F.col("buy_price")
    found = held.groupBy("hold_minutes").agg(
        F.count("*").alias("trades"), F.sum(profit).alias("profit"), F.avg(F.col("price") / F.col("buy_price") - 1).alias("mean_return"),
        F.avg((profit > 1e-9).cast("int")).alias("hit_rate"))
    every = picks.sparkSession.range(1, minutes + 1).select(F.col("id").cast("int").alias("hold_minutes"))
    return every.join(found, "hold_minutes", "left").na.fill(0, ["trades"])


def hold_profit_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profit of all backtest picks after each minute of holding, up to an hour: when is it best to sell?"""
    return hold_profits(session_picks(scored_candidates(load_features(spark, tables_dir))), load_prices(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL

_SCORABLE = """"close" IS NOT NULL AND ret IS NOT NULL AND sma_20 IS NOT NULL
  AND momentum_5 IS NOT NULL AND boll_width_30 IS NOT NULL"""

_SESSION_SQL = """dayofweek({c} AT TIME ZONE 'America/New_York') BETWEEN 1 AND 5
  AND ({c} AT TIME ZONE 'America/New_York')::TIME BETWEEN TIME '09:30:00' AND TIME '16:00:00'"""

TOP_K_PICKS_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC) AS rn
                 FROM feat WHERE {_SCORABLE}) WHERE rn = 1),
scored AS (SELECT symbol, bar_ts, "close", sma_20 / "close" - 1 AS score FROM newest)
SELECT symbol, bar_ts, "close", score,
       row_number() OVER (ORDER BY score DESC, symbol)::INTEGER AS rank
FROM scored WHERE score IS NOT NULL AND NOT isnan(score)
ORDER BY score DESC, symbol LIMIT 3"""

_CANDIDATES_SQL = f"""
cand AS (
  SELECT symbol, bar_ts, "close", bar_ts + INTERVAL 15 MINUTE AS cycle_ts, sma_20 / "close" - 1 AS score
  FROM feat WHERE {_SCORABLE} AND isfinite(sma_20 / "close" - 1))"""

TOP_K_PER_CYCLE_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()}, {_CANDIDATES_SQL}
SELECT cycle_ts, symbol, "close", score, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY cycle_ts ORDER BY score DESC, symbol)::INTEGER AS rank FROM cand)
WHERE rank <= 3"""

PICKS_SQL = f"""WITH {CURRENT_BARS_SQL}, {features_sql()}, {_CANDIDATES_SQL},
vp AS (
  SELECT tick_id, any_value(symbol) AS symbol, any_value(ts) AS ts, any_value(seq) AS seq, any_value(price) AS price
  FROM tick_prints WHERE price IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY tick_id),
lp AS (SELECT symbol, ts, arg_max(price, seq) AS price FROM vp GROUP BY ALL),
picks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cycle_ts ORDER BY score DESC, symbol)::INTEGER AS rank
    FROM cand WHERE {_SESSION_SQL.format(c='cycle_ts')})
  WHERE rank <= 3)"""

_BOUGHT_SQL = f"""{PICKS_SQL},
bought AS (
  SELECT p.*, lp.price AS buy_price, p.cycle_ts + INTERVAL 883 SECOND AS sell_ts
  FROM picks p ASOF LEFT JOIN lp ON p.symbol = lp.symbol AND p.cycle_ts >= lp.ts)"""

CYCLE_TRADE_BACKTEST_SQL = f"""{_BOUGHT_SQL}
SELECT b.cycle_ts, b.symbol, b.rank, b.score, b.buy_price, b.sell_ts,
       lp.price AS sell_price, lp.price - b.buy_price AS profit
FROM bought b ASOF LEFT JOIN lp ON b.symbol = lp.symbol AND b.sell_ts >= lp.ts"""

HOLD_PROFIT_CURVE_SQL = f"""{_BOUGHT_SQL},
held AS (SELECT symbol, buy_price, m::INTEGER AS hold_minutes, cycle_ts + m * INTERVAL 1 MINUTE AS at
         FROM bought CROSS JOIN range(1, 61) AS r(m) WHERE buy_price IS NOT NULL),
sold AS (SELECT h.*, lp.price FROM held h ASOF LEFT JOIN lp ON h.symbol = lp.symbol AND h.at >= lp.ts)
SELECT m::INTEGER AS hold_minutes, count(price)::BIGINT AS trades, sum(price - buy_price) AS profit, avg(price / buy_price - 1) AS mean_return,
       avg(CASE WHEN price - buy_price > 1e-9 THEN 1 WHEN price IS NOT NULL THEN 0 END) AS hit_rate
FROM range(1, 61) AS r(m) LEFT JOIN sold ON hold_minutes = m GROUP BY 1"""
