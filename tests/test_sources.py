"""Raw file parsing: wide snapshots, trade ledgers, position documents."""

from __future__ import annotations

import datetime as dt
import os

from tickloom.sources import wide_csv
from tickloom.sources.ledger import consolidate, parse_ledger_lines, read_ledger_files
from tickloom.sources.ledger_sink import append_trades
from tickloom.sources.positions import parse_positions, quarantined_positions

WIDE = """Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume
Ticker,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B
Datetime,,,,,,,,,,
2024-01-02 14:30:00+00:00,10.5,20.5,11,21,9.5,19.5,10,20,100,200.0
2024-01-02 14:45:00+00:00,10.75,,11,,10,,10.5,,150,"""


def lines_df(spark, files: dict[str, str]):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((len(rows), name, i + 1, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, text string")


def test_wide_file_to_long_bars(spark):
    crlf = "\r\n".join(WIDE.split("\n")).replace("Datetime", "datetime")
    other = WIDE.replace("B-B", "CCC").replace("Price,Close,Close,High,High", "Price,close,close,HIGH,HIGH")
    got = wide_csv.wide_to_long(lines_df(spark, {"a.csv": WIDE, "b.csv": crlf, "c.csv": other,
                                                 "short.csv": "Price,Close\nTicker,AAA"})).collect()
    by = {(r.file_name, r.symbol, r.bar_ts.minute): r for r in got}
    assert len(got) == 12
    bb = by[("a.csv", "B-B", 30)]
    assert (bb.open, bb.high, bb.low, bb.close, bb.volume) == (20.0, 21.0, 19.5, 20.5, 200)
    empty = by[("b.csv", "B-B", 45)]
    assert (empty.open, empty.close, empty.volume) == (None, None, None)
    assert by[("c.csv", "CCC", 30)].high == 21.0
    assert not any(r.file_name == "short.csv" for r in got)


def test_validation_counts_lines(spark):
    checks = {r.file_name: (r.n_lines, r.ok) for r in
              wide_csv.validate(lines_df(spark, {"a.csv": WIDE, "h.csv": "Price,Close\nTicker,AAA\nDatetime,"})).collect()}
    assert checks == {"a.csv": (5, True), "h.csv": (3, False)}


def test_daily_wide_files_round_trip(spark, scratch):
    t = dt.datetime(2024, 1, 2, 14, 30)
    bars = spark.createDataFrame(
        [("AAA", t, 10.0, 11.0, 9.5, 10.5, 100, dt.date(2024, 1, 2)),
         ("B-B", t, 20.0, 21.0, 19.5, 1.0e-7, 200, dt.date(2024, 1, 2)),
         ("AAA", t + dt.timedelta(minutes=15), None, None, None, None, None, dt.date(2024, 1, 2)),
         ("AAA", t + dt.timedelta(days=1), 1.0, 1.0, 1.0, 1.0, None, dt.date(2024, 1, 3))],
        "symbol string, bar_ts timestamp, open double, high double, low double, close double, volume long, day date")
    path = os.path.join(scratch, "wide")
    wide_csv.write_daily_files(bars, path)
    days = sorted(d for d in os.listdir(path) if d.startswith("day="))
    assert days == ["day=2024-01-02", "day=2024-01-03"]
    first = [f for f in os.listdir(os.path.join(path, days[0])) if f.endswith(".txt")]
    assert len(first) == 1
    text = open(os.path.join(path, days[0], first[0])).read().splitlines()
    assert text[0] == "Price,Close,Close,High,High,Low,Low,Open,Open,Volume,Volume"
    assert text[1] == "Ticker,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B,AAA,B-B"
    assert text[2] == "Datetime" + "," * 10
    assert text[3].startswith("2024-01-02 14:30:00+00:00,") and text[4].startswith("2024-01-02 14:45:00+00:00,")
    back = wide_csv.wide_to_long(wide_csv.read_wide_files(spark, path))
    got = {(r.symbol, r.bar_ts): (r.open, r.high, r.low, r.close, r.volume) for r in back.collect()}
    assert got[("B-B", t)] == (20.0, 21.0, 19.5, 1.0e-7, 200)
    assert got[("AAA", t + dt.timedelta(minutes=15))] == (None, None, None, None, None)
    # B-B had no bar at 14:45: the wide layout shows it as an all-empty cell group.
    assert got[("B-B", t + dt.timedelta(minutes=15))] == (None, None, None, None, None)
    assert len(got) == 5


RECORDED = ("Stock,Entry Time,Exit Time,Buy Price,Sell Price,Profit/Loss\r\n"
            "AAA,2024-01-02 15:00:00,2024-01-02 15:14:43,10.0,10.5,0.5\r\n"
            "BBB ,2024-01-02 15:00:00,2024-01-02 15:14:43,20.0,20.0,-1.5E-14\r\n"
            "CCC,2024-01-02 15:00:00,2024-01-02 15:14:43,30.0,30.0,1.5")


def test_recorded_ledger_faults(spark, scratch):
    path = os.path.join(scratch, "ledgers")
    os.makedirs(path)
    with open(os.path.join(path, "trade_log.csv"), "w", newline="") as f:
        f.write(RECORDED)
    trades = consolidate(parse_ledger_lines(read_ledger_files(spark, path)))
    got = {r.symbol: r for r in trades.collect()}
    assert set(got) == {"AAA", "BBB", "CCC"}
    assert got["BBB"].logged_profit == -1.5e-14 and got["BBB"].profit == 0.0
    assert got["AAA"].profit == 0.5 and got["CCC"].profit == 0.0 and got["CCC"].logged_profit == 1.5
    assert got["AAA"].layout == "recorded"


def test_misaligned_and_short_layouts(spark):
    files = {
        "m.csv": "Ticker,BuyTime,BuyPrice,SellTime,SellPrice,Profit,ExpectedReturn\n"
                 "AAA,2024-01-02 15:00:00,2024-01-02 15:14:43,10.0,10.5,0.5",
        "s.csv": "Stock,Entry Time,Exit Time,Profit/Loss\nBBB,2024-01-02 15:00:00,2024-01-02 15:14:43,0.25\n\n",
        "x.csv": "something,else\nCCC,1,2",
        "h.csv": "Stock,Entry Time,Exit Time,Profit/Loss",
    }
    got = {r.symbol: r for r in parse_ledger_lines(lines_df(spark, files)).collect()}
    assert set(got) == {"AAA", "BBB"}
    assert (got["AAA"].buy_price, got["AAA"].sell_price, got["AAA"].sell_ts.minute) == (10.0, 10.5, 14)
    assert got["BBB"].buy_price is None and got["BBB"].logged_profit == 0.25


def test_appending_twice_keeps_one_copy(spark, scratch):
    t = dt.datetime(2024, 1, 2, 15)
    trades = spark.createDataFrame([("AAA", t, 10.0), ("BBB", t, 20.0), ("AAA", t, 10.0)],
                                   "symbol string, buy_ts timestamp, buy_price double")
    path = os.path.join(scratch, "ledger")
    append_trades(spark, trades, path)
    append_trades(spark, trades, path)
    assert spark.read.parquet(path).count() == 2


def test_positions_parse_and_quarantine(spark):
    docs = spark.createDataFrame([
        (1, "a.json", '[{"Ticker": "AAA", "BuyTime": "2024-01-02T15:00:00.123456", "BuyPrice": 1.5},\n'
                      ' {"Ticker": "BBB ", "BuyTime": "2024-01-02T15:00:00.123456", "BuyPrice": null,'
                      ' "ExpectedReturn": 0.01}]'),
        (2, "b.json", '[{"Ticker": "CCC", "BuyTime": "2024-01-02T15:00'),  # cut off: not valid JSON
    ], "doc_id long, file_name string, body string")
    rows = {r.pos: r for r in parse_positions(docs).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].buy_ts == dt.datetime(2024, 1, 2, 15, 0, 0, 123456) and rows[1].expected_return is None
    assert rows[2].symbol == "BBB" and rows[2].buy_price is None and rows[2].expected_return == 0.01
    assert [r.file_name for r in quarantined_positions(docs).collect()] == ["b.json"]
