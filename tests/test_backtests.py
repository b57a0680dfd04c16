"""Picks without hindsight, needless features, daily results and equal groups."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tickloom.operators.ranking import equal_groups
from tickloom.plans import backtests
from tickloom.plans.common import load_features

BAR = dt.timedelta(minutes=15)


def late_downloads(spark):
    """Made-up bars of three symbols over five days: most are downloaded at their close, many of BBB come days
    late, so that its last 30 known bars lie far apart, and some are revised."""
    rng = random.Random(5)
    rows = []
    for day in range(4, 9):
        for b in range(26):
            for name in ("AAA", "BBB", "CCC"):
                at = dt.datetime(2024, 3, day, 14, 30) + b * BAR
                close = None if name == "CCC" and day == 5 and b == 3 else 50 + rng.random()
                late = name == "BBB" and 4 < day < 7 and b % 3 > 0
                fetched = dt.datetime(2024, 3, 8, 18) if late else at + BAR + dt.timedelta(seconds=rng.choice([0, 0, 40]))
                rows.append((name, at, close, close, close, close, b, fetched))
                if rng.random() < 0.2:
                    revised = rng.choice([51.5, float("nan")]) if b % 5 == 0 else 50 + rng.random()
                    rows.append((name, at, revised, revised, revised, revised, b, fetched + dt.timedelta(hours=rng.randrange(40))))
    return spark.createDataFrame(rows + rows[:20], "symbol string, bar_ts timestamp, open double, high double, low double, close double, "
                                                   "volume long, fetched_ts timestamp")


@pytest.fixture()
def tables(spark, scratch):
    late_downloads(spark).write.parquet(os.path.join(scratch, "bar_history.parquet"))
    prints = [(i, n, dt.datetime(2024, 3, 4, 14) + i * dt.timedelta(minutes=7), i, 50.0 + i % 9, 1, dt.datetime(2024, 3, 9))
              for i in range(900) for n in [("AAA", "BBB", "CCC")[i % 3]]]
    spark.createDataFrame(prints, "tick_id long, symbol string, ts timestamp, seq long, price double, size long, recv_ts timestamp").write.parquet(
        os.path.join(scratch, "tick_prints.parquet"))
    return scratch


def reference(tables):
    con = duck("")
    for name, times in (("bar_history", ("bar_ts", "fetched_ts")), ("tick_prints", ("ts", "recv_ts"))):
        zoned = ", ".join(f"{c}::TIMESTAMPTZ AS {c}" for c in times)
        con.execute(f"CREATE VIEW {name} AS SELECT * REPLACE ({zoned}) FROM read_parquet('{tables}/{name}.parquet/*.parquet')")
    return con


def test_late_bars_widen_the_search_for_known_picks(spark, tables):
    found = backtests.hindsight_backtest(spark, tables)
    assert_same(found, reference(tables), backtests.HINDSIGHT_BACKTEST_SQL)
    far_back = found.where("symbol = 'BBB' and known_rank is not null and cycle_ts < '2024-03-08 18:00:00'").count()
    assert far_back and found.where("not known_rank <=> hindsight_rank").count()


def test_picks_of_an_empty_history(spark):
    assert backtests.known_candidates(late_downloads(spark).limit(0)).count() == 0


def test_ablation_learns_from_earlier_days_only(spark, tables):
    feats = load_features(spark, tables)
    out = {r["dropped"]: r for r in backtests.ablation(feats, test_days=2, num_trees=3).collect()}
    assert set(out) == {"none", "close", "ret", "sma_20", "momentum_5", "boll_width_30"}
    assert len({(r["train_rows"], r["test_rows"], r["baseline_mse"]) for r in out.values()}) == 1
    train, test = backtests.split_by_day(feats, 2)
    # A row whose label comes from the first test day belongs to neither part.
    assert train.agg(F.max("bar_ts")).first()[0] == dt.datetime(2024, 3, 6, 20, 30)
    assert test.agg(F.min("bar_ts")).first()[0].date() == dt.date(2024, 3, 7)


def test_ablation_without_earlier_days(spark, tables):
    rows = backtests.ablation(load_features(spark, tables), test_days=9, num_trees=3).collect()
    assert len(rows) == 6 and all(r["train_rows"] == 0 and r["test_mse"] is None for r in rows)


def test_ablation_split_matches_reference_sql(spark, sf0001):
    got = backtests.ablation(load_features(spark, sf0001), num_trees=2).select("train_rows", "test_rows", "baseline_mse").limit(1)
    assert_same(got, duck(sf0001), backtests.ABLATION_SPLIT_SQL)


def test_daily_results_match_reference_sql(spark, sf0001):
    got = backtests.daily_results(backtests.cycle_trade_backtest(spark, sf0001), "rule")
    assert_same(got, duck(sf0001), backtests.RULE_RESULTS_SQL)


def test_equal_groups(spark):
    for rows in (0, 3, 10, 47):
        df = spark.range(rows).select((F.col("id") % 5).alias("a"), "id").repartition(4)
        got = [r["group"] for r in equal_groups(df, ["a", "id"], 10).orderBy("a", "id").collect()]
        sizes = [rows // 10 + (g < rows % 10) for g in range(10)]
        assert got == [g + 1 for g in range(10) for _ in range(sizes[g])]
