"""Indicator windows on hand-built price ramps."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickloom.operators.filters import drop_incomplete
from tickloom.operators.indicators import add_features, bollinger
from tickloom.plans.features import default_filled_rows
from tickloom.schemas import FEATURE_COLUMNS

T0 = dt.datetime(2024, 1, 2, 14, 30)
BARS = "symbol string, bar_ts timestamp, close double"


def ramp(spark, n, gap=None, symbol="AAA"):
    rows = [(symbol, T0 + dt.timedelta(minutes=15 * i), None if i == gap else 100.0 + i) for i in range(n)]
    return spark.createDataFrame(rows, BARS)


def by_index(df):
    rows = df.orderBy("bar_ts").collect()
    return {i: r for i, r in enumerate(rows)}


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_ramp_features(spark):
    got = by_index(add_features(ramp(spark, 32)))
    width = 4 * math.sqrt(77.5)
    expected = {
        0: (None, 0.01, None, None, None),
        5: (0.009615, 0.009524, None, 5.0, None),
        18: (0.008547, 0.008475, None, 5.0, None),
        19: (0.008475, 0.008403, 109.5, 5.0, None),
        28: (0.007874, 0.007813, 118.5, 5.0, None),
        29: (0.007813, 0.007752, 119.5, 5.0, width),
        30: (0.007752, 0.007692, 120.5, 5.0, width),
        31: (0.007692, None, 121.5, 5.0, width),
    }
    for i, (ret, fwd, sma, mom, bw) in expected.items():
        r = got[i]
        assert approx(r.ret, ret), (i, r.ret)
        assert approx(r.fwd_ret, fwd), (i, r.fwd_ret)
        assert approx(r.sma_20, sma), (i, r.sma_20)
        assert approx(r.momentum_5, mom), (i, r.momentum_5)
        assert approx(r.boll_width_30, bw), (i, r.boll_width_30)


def test_complete_rows_of_ramp(spark):
    rows = drop_incomplete(add_features(ramp(spark, 32)), [*FEATURE_COLUMNS, "fwd_ret"]).collect()
    assert sorted(r.close for r in rows) == [129.0, 130.0]


def test_gap_carries_close_for_returns_only(spark):
    got = by_index(add_features(ramp(spark, 70, gap=35)))
    assert got[35].ret == 0.0
    assert approx(got[36].ret, 136.0 / 134.0 - 1)
    assert got[34].fwd_ret == 0.0
    assert got[35].momentum_5 is None and got[40].momentum_5 is None
    assert all(got[i].sma_20 is None for i in range(35, 55))
    assert got[55].sma_20 is not None
    assert all(got[i].boll_width_30 is None for i in range(35, 65))
    kept = drop_incomplete(add_features(ramp(spark, 70, gap=35)), [*FEATURE_COLUMNS, "fwd_ret"])
    idx = sorted(int(r.close - 100) for r in kept.collect())
    assert idx == list(range(29, 35)) + list(range(65, 69))


def test_symbols_do_not_affect_each_other(spark):
    one = add_features(ramp(spark, 40, symbol="AAA"))
    both = add_features(ramp(spark, 40, symbol="AAA").unionByName(ramp(spark, 35, gap=3, symbol="BBB")))
    a = sorted(tuple(r) for r in one.collect())
    b = sorted(tuple(r) for r in both.where("symbol = 'AAA'").collect())
    assert a == b


def test_later_bar_never_changes_earlier_feature(spark):
    short = add_features(ramp(spark, 40), with_forward=False)
    longer = add_features(ramp(spark, 41), with_forward=False).where(F.col("bar_ts") < T0 + dt.timedelta(minutes=15 * 40))
    assert sorted(tuple(r) for r in short.collect()) == sorted(tuple(r) for r in longer.collect())


def test_bands_are_mean_plus_minus_two_deviations(spark):
    upper, lower, width = bollinger()
    r = by_index(ramp(spark, 32).select("bar_ts", upper.alias("u"), lower.alias("l"), width.alias("w")))[31]
    sd = math.sqrt(77.5)
    assert approx(r.u, 116.5 + 2 * sd) and approx(r.l, 116.5 - 2 * sd) and approx(r.w, 4 * sd)


def test_default_filled_scoring_row(spark):
    rows = default_filled_rows(add_features(ramp(spark, 32))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.close, r.ret, r.sma_20, r.momentum_5, r.boll_width_30) == (130.0, 0.0, 130.0, 0.0, None)


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_partition_count_does_not_change_features(spark, partitions):
    base = ramp(spark, 45, gap=10).unionByName(ramp(spark, 33, symbol="B-B"))
    want = sorted(map(tuple, add_features(base).collect()))
    got = sorted(map(tuple, add_features(base.repartition(partitions)).collect()))
    assert got == want
