"""Market-hours predicate, bar-session predicate and price hygiene."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickloom.functions.calendar import in_session, is_session_bar_start, ny_date
from tickloom.functions.prices import is_valid_price, resolve_price
from tickloom.operators.bars import bucket_start, current_bars, ohlcv_bars, unique_prints, valid_prints


def test_market_hours_both_ends_and_daylight_time(spark):
    cases = [
        (dt.datetime(2024, 3, 8, 14, 29, 59, 999999), False),
        (dt.datetime(2024, 3, 8, 14, 30), True),
        (dt.datetime(2024, 3, 8, 21, 0), True),
        (dt.datetime(2024, 3, 8, 21, 0, 0, 1), False),
        (dt.datetime(2024, 3, 9, 15, 0), False),
        (dt.datetime(2024, 3, 11, 13, 30), True),
        (dt.datetime(2024, 3, 11, 20, 30), False),
        (dt.datetime(2024, 1, 1, 15, 0), True),
    ]
    df = spark.createDataFrame([(t, want) for t, want in cases], "ts timestamp, want boolean")
    got = df.select("want", in_session("ts").alias("got")).collect()
    assert all(r.want == r.got for r in got)


def test_session_bar_starts(spark):
    cases = [
        (dt.datetime(2024, 3, 8, 14, 30), True),    # 09:30 New York
        (dt.datetime(2024, 3, 8, 20, 45), True),    # 15:45
        (dt.datetime(2024, 3, 8, 21, 0), False),    # 16:00 starts after the session
        (dt.datetime(2024, 3, 11, 13, 30), True),   # 09:30 in daylight time
        (dt.datetime(2024, 3, 9, 15, 0), False),    # Saturday
    ]
    df = spark.createDataFrame(cases, "ts timestamp, want boolean")
    assert all(r.want == r.got for r in df.select("want", is_session_bar_start("ts").alias("got")).collect())


def test_trading_date_is_new_york_date(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 3, 0),)], "ts timestamp")
    assert df.select(ny_date("ts")).first()[0] == dt.date(2024, 3, 8)


def test_quote_fallback_order(spark):
    nan = float("nan")
    rows = [(9.0, 9.1, 9.2), (None, 10.0, 10.1), (nan, None, 10.5), (99.0, None, None),
            (None, None, None), (float("inf"), nan, 3.0)]
    df = spark.createDataFrame(rows, "last_price double, market_price double, minute_close double")
    price, source = resolve_price()
    got = [(r.p, r.s) for r in df.select(price.alias("p"), source.alias("s")).collect()]
    assert got == [(9.0, "last_price"), (10.0, "market_price"), (10.5, "minute_close"),
                   (99.0, "last_price"), (None, None), (3.0, "minute_close")]


def test_valid_price(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (-1.0,), (float("nan"),), (None,), (float("inf"),)], "p double")
    assert [r[0] for r in df.select(is_valid_price("p")).collect()] == [True, False, False, False, False, False]


def test_current_bars_latest_download_and_nan(spark):
    t = dt.datetime(2024, 1, 2, 14, 30)
    f1, f2 = dt.datetime(2024, 1, 2, 14, 46), dt.datetime(2024, 1, 2, 16, 0)
    rows = [
        ("AAA", t, 1.0, 2.0, 0.5, 1.5, 10, f1),
        ("AAA", t, 1.0, 2.0, 0.5, float("nan"), None, f2),
        ("AAA", t, 1.0, 2.0, 0.5, float("nan"), None, f2),
        ("BBB", t, None, None, None, None, None, f1),
    ]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp, open double, high double, low double, "
                                     "close double, volume long, fetched_ts timestamp")
    got = {r.symbol: r for r in current_bars(df, keep_fetched_ts=True).collect()}
    assert got["AAA"].close is None and got["AAA"].volume is None and got["AAA"].fetched_ts == f2
    assert got["BBB"].open is None and len(got) == 2


def test_tick_bars_first_last_by_time_then_seq(spark):
    t = dt.datetime(2024, 1, 2, 14, 30)
    rows = [
        (1, "AAA", t + dt.timedelta(seconds=5), 2, 10.2, 100),
        (2, "AAA", t + dt.timedelta(seconds=5), 1, 10.1, None),
        (2, "AAA", t + dt.timedelta(seconds=5), 1, 10.1, None),   # replayed print
        (3, "AAA", t + dt.timedelta(minutes=14, seconds=59), 3, 10.5, 50),
        (4, "AAA", t + dt.timedelta(minutes=14, seconds=59), 4, 0.0, 70),   # bad print
        (5, "AAA", t + dt.timedelta(minutes=15), 5, 11.0, None),
    ]
    df = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, seq long, price double, size long")
    bars = {r.bar_ts: r for r in ohlcv_bars(valid_prints(df), with_count=True).collect()}
    first = bars[t]
    assert (first.open, first.high, first.low, first.close, first.volume, first.prints) == (10.1, 10.5, 10.1, 10.5, 150, 3)
    second = bars[t + dt.timedelta(minutes=15)]
    assert second.volume is None and second.prints == 1


def test_replays_and_prints_without_id_or_time_count_once(spark):
    t = dt.datetime(2024, 1, 2, 14, 30)
    prints = [(k, sym, t + dt.timedelta(minutes=7 * k), k, 10.0) for k, sym in enumerate(["AAA", "BBB", "AAA", "AAA"])]
    prints += [(7, "AAA", None, 1, 10.0), (8, None, t, 1, 10.0)]
    no_id = [(None, sym, t + dt.timedelta(hours=h), 1, 10.0) for sym in ("AAA", "BBB") for h in range(3)]
    schema = "tick_id long, symbol string, ts timestamp, seq long, price double"
    rows = unique_prints(spark.createDataFrame([*prints, *no_id, *reversed(prints)], schema).repartition(5)).collect()
    assert {tuple(r) for r in rows if r.tick_id is not None} == set(prints)
    assert sorted(r.symbol for r in rows if r.tick_id is None) == ["AAA", "BBB"] and len(rows) == len(prints) + 2
    assert unique_prints(spark.createDataFrame([], schema)).collect() == []


def test_prints_of_a_bar_leave_deduplication_in_one_task(spark):
    t = dt.datetime(2024, 1, 2, 14, 30)
    rows = [(k, "AAA", t + dt.timedelta(minutes=k), k, 10.0) for k in range(60)]
    ticks = spark.createDataFrame(rows, "tick_id long, symbol string, ts timestamp, seq long, price double")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    try:
        tasks = {(r.bar_ts, r.task) for r in unique_prints(ticks).select(bucket_start("ts", 15).alias("bar_ts"), F.spark_partition_id().alias("task")).collect()}
    finally:
        spark.conf.unset(name)
    assert len(tasks) == 4
