"""Streams equal their batch twins over several micro-batches, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tickloom.catalog import TABLE_SCHEMAS
from tickloom.operators.bars import first_bars, ohlcv_bars, valid_prints
from tickloom.operators.indicators import add_features
from tickloom.streaming.common import StreamPaths
from tickloom.streaming.features import run_bar_features
from tickloom.streaming.prints import run_dedup_prints, run_quote_prices, run_tick_bars, store_new_prints
from tickloom.streaming.trading import run_cycle_picks, run_position_close_out, run_trade_ledger

T0 = dt.datetime(2024, 1, 2, 14, 30)


def add_file(spark, tables, name, rows):
    """Write one more Parquet file into the table folder (one new micro-batch)."""
    folder = os.path.join(tables, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    part = os.path.join(folder, f"part-{len(os.listdir(folder)):04d}")
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(part + ".tmp")
    src = [f for f in os.listdir(part + ".tmp") if f.endswith(".parquet")][0]
    os.rename(os.path.join(part + ".tmp", src), part + ".parquet")


def tick(i, minute, price=10.0, seq=None, recv_delay_s=1, symbol="AAA"):
    ts = T0 + dt.timedelta(minutes=minute)
    return (i, symbol, ts, seq if seq is not None else i, price, 100, ts + dt.timedelta(seconds=recv_delay_s))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def _rounded(df):
    shown = df.select(*[F.round(c, 9).alias(c) if c not in ("symbol", "bar_ts") else c for c in df.columns])
    return sorted((tuple(r) for r in shown.collect()), key=lambda r: r[:2])


def test_dedup_survives_restart(spark, scratch):
    tables = os.path.join(scratch, "tables")
    paths = StreamPaths.under(os.path.join(scratch, "dedup"))
    first = [tick(1, 0), tick(2, 1), tick(2, 1)]
    add_file(spark, tables, "tick_prints", first)
    assert run_dedup_prints(spark, tables, paths).count() == 2
    # A replay of print 2 in the next file, plus a new print.
    add_file(spark, tables, "tick_prints", [tick(2, 1), tick(3, 2)])
    out = run_dedup_prints(spark, tables, paths)
    assert sorted(r.tick_id for r in out.collect()) == [1, 2, 3]
    # Running again with nothing new adds nothing.
    assert run_dedup_prints(spark, tables, paths).count() == 3


def test_first_batch_is_read_once_and_later_ones_drop_stored_prints(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def stored(batch_id, rows):
        schema = TABLE_SCHEMAS["tick_prints"]
        frame = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
        return [r.tick_id for r in store_new_prints(frame, batch_id, os.path.join(scratch, "stored")).orderBy("tick_id").collect()]

    first = [tick(1, 0), tick(2, 1), tick(2, 1), tick(3, 50, symbol="BBB"), tick(None, 1, seq=1), tick(None, 70, seq=2, symbol="BBB")]
    # Prints without an id can't be told apart, so one of them is kept.
    assert stored(0, first) == [None, 1, 2, 3]
    assert read.value == len(first)
    assert stored(1, [tick(2, 1), tick(4, 2), tick(4, 2), tick(3, 50, symbol="BBB")]) == [4]
    assert stored(2, []) == []


def test_bars_stream_equals_batch_and_late_prints_correct_bars(spark, scratch):
    tables = os.path.join(scratch, "tables")
    paths = StreamPaths.under(os.path.join(scratch, "bars"))
    batch1 = [tick(i, i, 10.0 + i) for i in range(0, 20)]          # bars 14:30 and 14:45
    batch2 = [tick(100 + i, 40 + i, 20.0 + i) for i in range(0, 10)]  # bars 15:00 .. 15:15
    late = [tick(999, 1, 99.0, recv_delay_s=3600), tick(3, 3, 13.0)]   # for 14:30, already closed, and a replay
    add_file(spark, tables, "tick_prints", batch1)
    add_file(spark, tables, "tick_prints", batch2)
    schema = TABLE_SCHEMAS["tick_prints"]
    want = ohlcv_bars(valid_prints(spark.createDataFrame(batch1 + batch2, schema)))
    closed = run_tick_bars(spark, tables, paths, final=False, max_files=1)
    assert rows_of(closed) == [r for r in rows_of(want) if r[1] < T0 + dt.timedelta(minutes=30)]
    add_file(spark, tables, "tick_prints", late)
    for _ in range(2):
        out = run_tick_bars(spark, tables, paths, max_files=1)
        want = ohlcv_bars(valid_prints(spark.createDataFrame(batch1 + batch2 + late, schema)))
        assert rows_of(out.select(*want.columns)) == rows_of(want)


def test_streams_of_tables_without_rows(spark, scratch):
    tables = os.path.join(scratch, "tables")
    for name in ("tick_prints", "bar_history", "quote_polls", "position_docs"):
        add_file(spark, tables, name, [])
    results = [run(spark, tables, StreamPaths.under(os.path.join(scratch, run.__name__)))
               for run in (run_dedup_prints, run_tick_bars, run_bar_features, run_quote_prices)]
    prints = valid_prints(spark.read.schema(TABLE_SCHEMAS["tick_prints"]).parquet(f"{tables}/tick_prints.parquet"))
    results += [run_position_close_out(spark, tables, prints, f"{scratch}/closed"),
                run_cycle_picks(spark, f"{scratch}/run_bar_features/output", StreamPaths.under(f"{scratch}/picks"))]
    assert [out.count() for out in results] == [0] * 6


def test_late_and_backfilled_bars_repair_the_features_after_them(spark, scratch):
    tables, paths = os.path.join(scratch, "tables"), StreamPaths.under(os.path.join(scratch, "features"))
    rng = random.Random(7)
    rows = []
    for symbol in ("AAA", "B-B"):
        for k in range(90):
            ts = T0 + dt.timedelta(minutes=15 * k)
            close = None if rng.random() < 0.08 else round(rng.uniform(5, 20), 2)
            for download in range(rng.choice([1, 1, 2])):
                rows.append((symbol, ts, close, close, close, close, 5, ts + dt.timedelta(minutes=20 + 60 * download)))
                close = 99.0
    # Every file holds downloads from all over the history, so bars come before their predecessors.
    rng.shuffle(rows)
    for part in range(4):
        add_file(spark, tables, "bar_history", rows[part::4])
        out = run_bar_features(spark, tables, paths, max_files=1)
        seen = [row for k in range(part + 1) for row in rows[k::4]]
        want = add_features(first_bars(spark.createDataFrame(seen, TABLE_SCHEMAS["bar_history"])), with_forward=False)
        assert _rounded(out) == _rounded(want.select(*out.columns))


def test_trades_wait_for_their_prints_across_a_restart(spark, scratch):
    """A position due at 14:44:43 while prints end at 14:30 takes the price of a print that comes in the next run."""
    tables, root = os.path.join(scratch, "tables"), os.path.join(scratch, "closed")
    body = '[{"Ticker": "AAA", "BuyTime": "2024-01-02T14:30:00", "BuyPrice": 10.0}]'
    add_file(spark, tables, "position_docs", [(1, "a.json", body)])

    def closed(prints, **options):
        frame = spark.createDataFrame(prints, TABLE_SCHEMAS["tick_prints"])
        return [(r.doc_id, r.sell_price) for r in run_position_close_out(spark, tables, frame, root, **options).orderBy("doc_id").collect()]

    first, second = tick(1, 0, 10.0), tick(2, 14, 20.0)
    assert closed([first], final=False) == [] and closed([first]) == [(1, 10.0)]
    add_file(spark, tables, "position_docs", [(2, "b.json", body), (3, "c.json", "[{")])
    assert closed([first, second]) == [(1, 20.0), (2, 20.0)]
    # Once prints have arrived for two more days the price is final, and entered once.
    later = [first, second, tick(3, 3 * 24 * 60, 30.0)]
    assert closed(later, final=False) == [(1, 20.0), (2, 20.0)] == closed(later)
    assert closed([*later, tick(4, 14, 25.0, seq=9)]) == [(1, 20.0), (2, 20.0)]


def test_ledger_follows_changed_picks_until_they_are_final(spark, scratch):
    prints = spark.createDataFrame([tick(k, k, 10.0 + k, symbol=s) for k in range(30) for s in ("AAA", "BBB")], TABLE_SCHEMAS["tick_prints"])

    def ledger(symbols, minutes, **options):
        picks = spark.createDataFrame([(T0 + dt.timedelta(minutes=m), s, 1.0, 0.5, 1) for m, s in zip(minutes, symbols)],
                                      "cycle_ts timestamp, symbol string, close double, score double, rank int")
        rows = run_trade_ledger(spark, picks, prints, os.path.join(scratch, "ledger"), print_lateness="1 minute", **options).collect()
        return sorted((r.buy_ts, r.symbol, r.profit) for r in rows)

    assert ledger(["AAA"], [0]) == [(T0, "AAA", 14.0)]
    # The pick of a cycle that isn't final yet is replaced.
    assert ledger(["BBB"], [0]) == [(T0, "BBB", 14.0)]
    both = [(T0, "BBB", 14.0), (T0 + dt.timedelta(minutes=15), "AAA", 14.0)]
    assert ledger(["BBB", "AAA"], [0, 15]) == both == ledger(["BBB", "AAA"], [0, 15])
    assert ledger(["BBB", "AAA"], [0, 15], final=False) == both[:1]


def test_feature_stream_equals_batch_over_first_downloads(spark, scratch):
    tables = os.path.join(scratch, "tables")
    paths = StreamPaths.under(os.path.join(scratch, "features"))

    def bar(i, close, fetched_delay_min=16, symbol="AAA"):
        t = T0 + dt.timedelta(minutes=15 * i)
        return (symbol, t, close, close, close, close, 100, t + dt.timedelta(minutes=fetched_delay_min))

    a = [bar(i, 100.0 + i) for i in range(0, 25)] + [bar(i, 50.0 + (i % 3), symbol="B-B") for i in range(0, 25)]
    b = [bar(i, None if i == 30 else 100.0 + i) for i in range(25, 45)] + [bar(3, 7.0, fetched_delay_min=500)]
    c = [bar(i, 100.0 + i) for i in range(45, 60)] + [bar(i, 50.0, symbol="B-B") for i in range(25, 40)]
    add_file(spark, tables, "bar_history", a)
    run_bar_features(spark, tables, paths, max_files=1)
    add_file(spark, tables, "bar_history", b)
    add_file(spark, tables, "bar_history", c)
    out = run_bar_features(spark, tables, paths, max_files=1)
    hist = spark.createDataFrame(a + b + c, TABLE_SCHEMAS["bar_history"])
    want = add_features(first_bars(hist), with_forward=False).select(
        "symbol", "bar_ts", "close", "ret", "sma_20", "momentum_5", "boll_width_30")

    assert _rounded(out.select(*want.columns)) == _rounded(want)


def test_a_cycle_waits_for_late_symbols_as_long_as_it_is_told(spark, scratch):
    feats = os.path.join(scratch, "features")

    def add(symbols, sma, minutes):
        rows = [(s, T0 + dt.timedelta(minutes=m), 10.0, 0.0, sma + k, 0.0, 1.0) for k, s in enumerate(symbols) for m in minutes]
        spark.createDataFrame(rows, "symbol string, bar_ts timestamp, close double, ret double, sma_20 double, "
                                    "momentum_5 double, boll_width_30 double").write.mode("append").parquet(feats)

    def first_cycle(name, lateness):
        picks = run_cycle_picks(spark, feats, StreamPaths.under(os.path.join(scratch, name)), lateness=lateness)
        return [r.symbol for r in picks.where(F.col("cycle_ts") == T0 + dt.timedelta(minutes=15)).orderBy("rank").collect()]

    add("ABC", 10.0, range(0, 120, 15))
    assert first_cycle("short", "15 minutes") == first_cycle("long", "2 days") == ["C", "B", "A"]
    add("D", 20.0, [0])
    add("A", 10.0, [120])
    assert first_cycle("short", "15 minutes") == ["C", "B", "A"]
    assert first_cycle("long", "2 days") == ["D", "C", "B"]
