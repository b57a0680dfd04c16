"""As-of lookups against a brute-force answer, including ties, gaps and days without prints."""

from __future__ import annotations

import datetime as dt
import random

from tickloom.operators.asof import last_print_asof
from tickloom.operators.bars import valid_prints
from tickloom.functions.prices import resolve_price
from tickloom.plans.positions import close_positions
from tickloom.plans import ranking
from tickloom.plans.ranking import hold_profits

PRINTS = "tick_id long, symbol string, ts timestamp, seq long, price double"
PROBES = "pid long, symbol string, at timestamp"


def brute_force(prints, probes):
    out = {}
    for pid, sym, at in probes:
        best = None
        for _, s, ts, seq, price in prints:
            if s == sym and at is not None and ts <= at and (best is None or (ts, seq) > (best[0], best[1])):
                best = (ts, seq, price)
        out[pid] = (best[2], best[0]) if best else (None, None)
    return out


def test_random_asof_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    prints, probes = [], []
    for i in range(400):
        sym = rng.choice(["AAA", "BBB", "C-C"])
        # Coarse times so that many prints share a time; several days, some empty.
        ts = base + dt.timedelta(days=rng.choice([0, 1, 3, 4]), minutes=rng.randrange(0, 1440, 30))
        prints.append((i, sym, ts, rng.randrange(1000), round(rng.uniform(1, 100), 2)))
    for j in range(150):
        sym = rng.choice(["AAA", "BBB", "C-C", "ZZZ"])
        at = base + dt.timedelta(days=rng.choice([0, 1, 2, 3, 5]), minutes=rng.randrange(0, 1440, 30))
        probes.append((j, sym, at))
    probes.append((999, "AAA", None))
    want = brute_force(prints, probes)
    p_df = spark.createDataFrame(prints, PRINTS)
    q_df = spark.createDataFrame(probes, PROBES)
    got = {r.pid: (r.match_price, r.match_ts) for r in last_print_asof(q_df, p_df, "at").collect()}
    assert got == want


def test_lookup_across_seconds_minutes_and_hours_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, 14, 58)
    at = lambda span: base + dt.timedelta(seconds=rng.randrange(span), microseconds=rng.choice([0, 0, 250_000, 999_999]))
    prints = [(i, rng.choice(["AAA", "BBB"]), at(300), i % 7 * 1000 + i, round(rng.uniform(1, 100), 2)) for i in range(150)]
    prints += [(200 + i, "CCC", base + dt.timedelta(minutes=45 * i, seconds=59), i, 1.0 + i) for i in range(8)]
    probes = [(j, rng.choice(["AAA", "BBB", "CCC", "ZZZ"]), at(rng.choice([240, 5 * 3600]))) for j in range(120)]
    probes += [(500, None, base), (501, "AAA", None), (502, "AAA", dt.datetime(1960, 1, 1)), (503, "CCC", base + dt.timedelta(minutes=45, seconds=59))]
    want = brute_force(prints, probes)
    # Replays, and prints without a symbol or a time, change nothing.
    odd = [(900, None, base, 1, 5.0), (901, "AAA", None, 1, 5.0), *prints[:20]]
    found = last_print_asof(spark.createDataFrame(probes, PROBES), spark.createDataFrame(prints + odd, PRINTS), "at")
    assert {r.pid: (r.match_price, r.match_ts) for r in found.collect()} == want


def test_lookup_reads_the_prints_three_times(spark):
    """Once for the times of the last prints, and once each for the prices before and in the seconds of the probes."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    base = dt.datetime(2024, 1, 1)
    prints = spark.createDataFrame([(i, "AAA", base + dt.timedelta(seconds=40 * i), i, float(i)) for i in range(300)], PRINTS).mapInArrow(counted, PRINTS)
    probes = spark.createDataFrame([(1, "AAA", base + dt.timedelta(seconds=7001)), (2, "BBB", base)], PROBES)
    assert {r.pid: r.match_price for r in last_print_asof(probes, prints, "at").collect()} == {1: 175.0, 2: None}
    assert read.value == 3 * 300


def test_pick_with_quote_fallback_prices(spark):
    # Quote polls for one symbol, resolved to one price per poll, then used as prints.
    t = dt.datetime(2024, 1, 2)
    nan = float("nan")
    polls = [(1, "AAA", t.replace(hour=14, minute=59), 1, 9.0, 9.1, 9.2),
             (2, "AAA", t.replace(hour=15), 2, None, 10.0, 10.1),
             (3, "AAA", t.replace(hour=15, minute=14), 3, nan, None, 10.5),
             (4, "AAA", t.replace(hour=15, minute=14, second=44), 4, 99.0, None, None)]
    df = spark.createDataFrame(polls, "tick_id long, symbol string, ts timestamp, seq long, "
                                      "last_price double, market_price double, minute_close double")
    price, _ = resolve_price()
    ticks = valid_prints(df.select("tick_id", "symbol", "ts", "seq", price.alias("price")))
    pos = spark.createDataFrame([("AAA", t.replace(hour=15), 10.0), ("AAA", t.replace(hour=14), 5.0)],
                                "symbol string, buy_ts timestamp, buy_price double")
    got = {r.buy_ts: r for r in close_positions(pos, ticks, None).collect()}
    r = got[t.replace(hour=15)]
    assert r.sell_ts == t.replace(hour=15, minute=14, second=43)
    assert r.sell_price == 10.5 and abs(r.profit - 0.5) < 1e-12
    early = got[t.replace(hour=14)]
    assert early.sell_price is None and early.profit is None


def test_positions_not_due_stay_open(spark):
    t = dt.datetime(2024, 1, 2, 15)
    ticks = spark.createDataFrame([(1, "AAA", t, 1, 10.0)], PRINTS)
    pos = spark.createDataFrame([("AAA", t, 10.0)], "symbol string, buy_ts timestamp, buy_price double")
    r = close_positions(pos, ticks, t + dt.timedelta(seconds=100)).first()
    assert r.status == "open" and r.sell_ts is None and r.profit is None


def test_tolerance_rejects_stale_prints(spark):
    t = dt.datetime(2024, 1, 2, 15)
    ticks = spark.createDataFrame([(1, "AAA", t, 1, 10.0)], PRINTS)
    probes = spark.createDataFrame([(1, "AAA", t + dt.timedelta(seconds=30)), (2, "AAA", t + dt.timedelta(seconds=90))],
                                   PROBES)
    got = {r.pid: r.match_price for r in last_print_asof(probes, ticks, "at", tolerance_seconds=60).collect()}
    assert got == {1: 10.0, 2: None}


def test_prints_are_dropped_before_any_join_shuffles_them(spark):
    base = dt.datetime(2024, 1, 1)
    p_df = spark.range(5000).selectExpr("id as tick_id", "'AAA' as symbol", "timestamp_seconds(id * 7) as ts", "id as seq", "double(id) as price")
    q_df = spark.createDataFrame([(1, "AAA", base)], PROBES)
    plan = last_print_asof(q_df, p_df, "at")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and plan.count("strategy=broadcast") >= 2


def test_holding_times_share_one_lookup_that_drops_prints_early(spark):
    p_df = spark.range(5000).selectExpr("id as tick_id", "'AAA' as symbol", "timestamp_seconds(id * 7) as ts", "id as seq", "double(id + 1) as price")
    picks = spark.createDataFrame([(dt.datetime(1970, 1, 1, 1), "AAA")], "cycle_ts timestamp, symbol string")
    found = hold_profits(picks, p_df, minutes=3)
    assert "LeftSemi" not in found._jdf.queryExecution().optimizedPlan().toString()
    bought = 3600 // 7
    assert [(r.trades, r.profit) for r in found.orderBy("hold_minutes").collect()] == [(1, float((3600 + 60 * m) // 7 - bought)) for m in (1, 2, 3)]


def test_picks_are_looked_up_once_however_long_they_are_held(spark, monkeypatch):
    looked_up = []
    monkeypatch.setattr(ranking, "last_print_asof", lambda probes, *args, **more: looked_up.append(probes.count()) or last_print_asof(probes, *args, **more))
    p_df = spark.createDataFrame([(1, "AAA", dt.datetime(2024, 1, 1), 1, 10.0)], PRINTS)
    picks = spark.createDataFrame([(dt.datetime(2024, 1, 1, h), "AAA") for h in (1, 2)], "cycle_ts timestamp, symbol string")
    assert [(r.trades, r.profit) for r in hold_profits(picks, p_df, minutes=60).collect()] == [(2, 0.0)] * 60
    assert looked_up == [2]


def test_profit_by_holding_time_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1, 14)
    # Whole seconds, so that prints fall on minutes and on each other; one symbol is bought between minutes as well.
    prints = [(i, rng.choice(["AAA", "BBB"]), base + dt.timedelta(seconds=rng.choice([60, 20]) * rng.randrange(400)), i, round(rng.uniform(1, 100), 2)) for i in range(500)]
    picks = [(base + dt.timedelta(minutes=15 * n), sym) for n in range(-1, 12) for sym in ("AAA", "BBB", "ZZZ")]
    picks += [(base + dt.timedelta(minutes=50, seconds=20, microseconds=5), "BBB"), (base + dt.timedelta(minutes=15), "AAA")]
    at = lambda m: {n: p for n, (p, _) in brute_force(prints, [(n, sym, c + dt.timedelta(minutes=m)) for n, (c, sym) in enumerate(picks)]).items()}
    bought = {n: p for n, p in at(0).items() if p is not None}
    got = hold_profits(spark.createDataFrame(picks, "cycle_ts timestamp, symbol string"), spark.createDataFrame(prints, PRINTS), minutes=75)
    rows = got.orderBy("hold_minutes").collect()
    assert [r.hold_minutes for r in rows] == list(range(1, 76))
    for r in rows:
        sold = at(r.hold_minutes)
        gains = [sold[n] - p for n, p in bought.items()]
        assert r.trades == len(bought) and abs(r.profit - sum(gains)) < 1e-6
        assert abs(r.hit_rate - sum(g > 1e-9 for g in gains) / len(gains)) < 1e-12
        assert abs(r.mean_return - sum(sold[n] / p - 1 for n, p in bought.items()) / len(bought)) < 1e-9
