"""Top-k rules, error metric and model invariants."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tickloom.operators import model as m
from tickloom.operators.ranking import top_k, top_k_per_group

T = dt.datetime(2024, 1, 2, 15)


def test_top_k_ties_nan_and_null(spark):
    rows = [("AAA", -0.01), ("BBB", 0.02), ("CCC", -0.01), ("DDD", -0.01), ("EEE", float("nan")), ("FFF", None)]
    df = spark.createDataFrame(rows, "symbol string, score double")
    got = [(r.symbol, r.rank) for r in top_k(df, "score", 3).orderBy("rank").collect()]
    assert got == [("BBB", 1), ("AAA", 2), ("CCC", 3)]


def test_top_k_per_cycle(spark):
    rows = [(T, "AAA", 1.0), (T, "BBB", 3.0), (T, "CCC", 2.0), (T, "DDD", 0.5),
            (T + dt.timedelta(minutes=15), "AAA", 1.0)]
    df = spark.createDataFrame(rows, "cycle_ts timestamp, symbol string, score double")
    got = sorted((r.cycle_ts, r.rank, r.symbol) for r in top_k_per_group(df, "cycle_ts").collect())
    assert got == [(T, 1, "BBB"), (T, 2, "CCC"), (T, 3, "AAA"), (T + dt.timedelta(minutes=15), 1, "AAA")]


def test_mean_squared_error(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 6.0)], "fwd_ret double, predicted_return double")
    r = m.mean_squared_error(df).first()
    assert r.rows == 3 and abs(r.mse - 3.0) < 1e-12


def planted(spark, n=1000):
    rng = random.Random(3)
    rows = []
    for i in range(n):
        up = i % 2 == 0
        rows.append(("S%03d" % (i % 50), T + dt.timedelta(minutes=15 * i), 100.0 + rng.random(),
                     rng.uniform(-0.01, 0.01), 100.0 + rng.random(),
                     rng.uniform(0.5, 2.0) if up else -rng.uniform(0.5, 2.0),
                     rng.uniform(1, 3), 0.01 if up else -0.01))
    return spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double, ret double, sma_20 double, "
                                       "momentum_5 double, boll_width_30 double, fwd_ret double")


def test_forest_learns_planted_signal(spark):
    train = planted(spark)
    model = m.fit_forest(train)
    assert model.getNumTrees == 100
    scored = m.predict_returns(model, train)
    stats = scored.agg(F.min("predicted_return").alias("lo"), F.max("predicted_return").alias("hi"),
                       F.avg(F.when(F.col("momentum_5") > 0, F.col("predicted_return"))).alias("up"),
                       F.avg(F.when(F.col("momentum_5") < 0, F.col("predicted_return"))).alias("down")).first()
    eps = 1e-12  # tree leaves average labels; allow for rounding in the sum
    assert -0.01 - eps <= stats.lo <= stats.hi <= 0.01 + eps
    assert stats.up > 0 > stats.down
    err = m.mean_squared_error(scored).first().mse
    assert err < 0.01 ** 2


def test_forest_is_repeatable_for_a_fixed_layout(spark):
    train = planted(spark, 300)
    a = m.predict_returns(m.fit_forest(train), train).orderBy("bar_ts").select("predicted_return").collect()
    b = m.predict_returns(m.fit_forest(train.repartition(5)), train).orderBy("bar_ts").select("predicted_return").collect()
    assert a == b


def test_missing_feature_is_scored_when_kept(spark):
    train = planted(spark, 200)
    model = m.fit_forest(train)
    row = spark.createDataFrame([("X", T, 100.0, 0.0, 100.0, 0.0, None)],
                                "symbol string, bar_ts timestamp, close double, ret double, sma_20 double, "
                                "momentum_5 double, boll_width_30 double")
    p = m.predict_returns(model, row, handle_invalid="keep").first().predicted_return
    assert -0.01 - 1e-12 <= p <= 0.01 + 1e-12


def test_signals_to_trades_keeps_undue_picks_open(spark):
    from tickloom.plans.ranking import signals_to_trades

    cycle = dt.datetime(2024, 3, 8, 15, 0)          # 10:00 New York, inside the session
    scored = spark.createDataFrame([(cycle, "AAA", 0.5), (cycle, "BBB", 0.1)],
                                   "cycle_ts timestamp, symbol string, score double")
    ticks = spark.createDataFrame([(1, "AAA", cycle, 1, 10.0), (2, "AAA", cycle + dt.timedelta(seconds=800), 2, 11.0),
                                   (3, "BBB", cycle, 3, 5.0)],
                                  "tick_id long, symbol string, ts timestamp, seq long, price double")
    closed = {r.symbol: r for r in signals_to_trades(scored, ticks).collect()}
    assert closed["AAA"].profit == 1.0 and closed["AAA"].rank == 1 and closed["BBB"].profit == 0.0
    early = signals_to_trades(scored, ticks, as_of=cycle + dt.timedelta(seconds=100)).collect()
    assert {r.status for r in early} == {"open"} and all(r.profit is None for r in early)


def test_rank_signals_as_of_uses_no_later_bars(spark):
    from tickloom.plans.model import rank_signals

    rng = random.Random(11)
    rows = []
    for s in ("AAA", "BBB", "CCC", "DDD"):
        price = 100.0
        for i in range(80):
            price *= 1 + rng.uniform(-0.01, 0.01)
            rows.append((s, T + dt.timedelta(minutes=15 * i), round(price, 2)))
    bars = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double")
    cut = T + dt.timedelta(minutes=15 * 60)
    picks = rank_signals(bars, as_of=cut).collect()
    assert [r["rank"] for r in picks] == [1, 2, 3]
    assert all(r.bar_ts + dt.timedelta(minutes=15) <= cut for r in picks)
    latest = rank_signals(bars, per_symbol=False).collect()
    assert len({r.bar_ts for r in latest}) == 1
