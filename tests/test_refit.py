"""Rolling refits checked against a brute-force replay of the same calendar.

For every refit time T the replay picks the trailing five trading days with a
bar closed by T, counts the complete training rows whose label was known by
T, and assigns each scorable bar to the last refit at or before its close.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickloom.operators import model as m
from tickloom.operators.refit import refit_features, rolling_refit

FEATURES = list(m.FEATURE_COLUMNS)
BAR = dt.timedelta(minutes=15)


def odd_bars(spark):
    """Three symbols over nine weekdays of twelve session bars, with a missing
    close, a NaN close, a skipped bar and a symbol that starts late."""
    rng = random.Random(11)
    rows = []
    day = dt.datetime(2024, 3, 1, 14, 30)  # 09:30 New York, before the clock change
    days = []
    while len(days) < 9:
        if day.weekday() < 5:
            days.append(day)
        day += dt.timedelta(days=1)
    for sym in ("AAA", "BBB", "CCC"):
        price = 50.0 + rng.random() * 10
        for d_i, start in enumerate(days):
            if sym == "CCC" and d_i < 2:
                continue
            for b in range(12):
                ts = start + b * BAR
                if sym == "BBB" and d_i == 4 and b == 7:
                    continue  # a bar the vendor never sent
                price *= 1 + rng.uniform(-0.01, 0.01)
                close = price
                if sym == "AAA" and d_i == 5 and b == 3:
                    close = None
                if sym == "BBB" and d_i == 6 and b == 2:
                    close = float("nan")
                rows.append((sym, ts, price, price * 1.001, price * 0.999, close, 100 + b))
    return spark.createDataFrame(
        rows, "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume bigint")


def complete(pdf, cols):
    ok = np.ones(len(pdf), dtype=bool)
    for c in cols:
        v = pdf[c].astype(float).to_numpy()
        ok &= np.isfinite(v)
    return pdf[ok]


def replay(feats, every, sessions=5):
    """Expected (refit_ts, symbol, bar_ts) -> train_rows, and each refit's label range."""
    cycles = sorted(feats["cycle_ts"].unique())
    refits = cycles[::every]
    first_close = feats.groupby("day")["cycle_ts"].min().sort_values()
    train_all = complete(feats, FEATURES + ["fwd_ret"])
    score_all = complete(feats, FEATURES)
    expected, ranges = {}, {}
    for i, t in enumerate(refits):
        known = list(first_close[first_close <= t].index)[-sessions:]
        train = train_all[train_all["day"].isin(known) & (train_all["label_ts"] <= t)]
        if len(train) == 0:
            continue
        ranges[t] = (train["fwd_ret"].min(), train["fwd_ret"].max())
        hi = refits[i + 1] if i + 1 < len(refits) else None
        scored = score_all[(score_all["cycle_ts"] >= t) & ((score_all["cycle_ts"] < hi) if hi is not None else True)]
        for r in scored.itertuples():
            expected[(t, r.symbol, r.bar_ts)] = len(train)
    return expected, ranges


def test_rolling_refit_matches_replay(spark, scratch):
    bars = odd_bars(spark)
    every = 6
    feats = refit_features(bars).toPandas()
    expected, ranges = replay(feats, every)
    assert len(ranges) > 3 and len(expected) > 50

    got = rolling_refit(spark, bars, scratch + "/refits", refit_every=every, num_trees=3).toPandas()
    keys = {(r.refit_ts, r.symbol, r.bar_ts): r.train_rows for r in got.itertuples()}
    assert len(keys) == len(got)  # each bar is scored once per refit
    assert keys == expected
    # Tree leaves average training labels, so no prediction leaves the refit's label range.
    for r in got.itertuples():
        lo, hi = ranges[r.refit_ts]
        assert lo - 1e-12 <= r.predicted_return <= hi + 1e-12
        assert r.cycle_ts >= r.refit_ts and math.isfinite(r.close)


def test_rolling_refit_resumes(spark, scratch):
    """A second run over the same folder reuses finished refits and returns the same rows."""
    bars = odd_bars(spark)
    out = scratch + "/refits"
    first = rolling_refit(spark, bars, out, refit_every=24, num_trees=3).toPandas()
    again = rolling_refit(spark, bars, out, refit_every=24, num_trees=3).toPandas()
    cols = ["refit_ts", "symbol", "bar_ts", "predicted_return", "train_rows"]
    a = first[cols].sort_values(cols[:3]).reset_index(drop=True)
    b = again[cols].sort_values(cols[:3]).reset_index(drop=True)
    assert a.equals(b)


def test_later_revisions_leave_earlier_refits_alone(spark, scratch):
    """Bars are downloaded as they close; on the last day all earlier ones are revised beyond recognition."""
    bars = odd_bars(spark)
    first = bars.withColumn("fetched_ts", F.col("bar_ts") + F.expr("INTERVAL 16 MINUTES"))
    last_day = bars.agg(F.max("bar_ts")).first()[0].replace(hour=0, minute=0)
    revised = first.where(F.col("bar_ts") < F.lit(last_day)).withColumns(
        {"close": F.col("close") * 3 + F.hash("bar_ts") % 7, "fetched_ts": F.lit(last_day).cast("timestamp")})
    columns = ["refit_ts", "symbol", "bar_ts", "predicted_return", "train_rows"]

    def predicted(name, downloads):
        out = rolling_refit(spark, bars, f"{scratch}/{name}", refit_every=None, num_trees=3, max_depth=3, downloads=downloads)
        return sorted(tuple(r) for r in out.select(*columns).collect())

    before, after = predicted("first", first), predicted("revised", first.unionByName(revised))
    early = [row for row in before if row[0] < last_day]
    assert early and early == [row for row in after if row[0] < last_day]
    assert [row for row in before if row[0] >= last_day] != [row for row in after if row[0] >= last_day]
