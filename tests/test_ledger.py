"""The trade ledger: corrections, repeated runs, export and the equity curve, on hand-written rows."""

from __future__ import annotations

import datetime as dt
import os

from tickloom.catalog import TABLE_SCHEMAS
from tickloom.plans import ledger

T0 = dt.datetime(2024, 1, 2, 14, 30)
HEADER = "Stock,Entry Time,Exit Time,Buy Price,Sell Price,Profit/Loss"
TRADE = "symbol string, buy_ts timestamp, sell_ts timestamp, buy_price double, sell_price double, profit double"


def trades(spark, *rows):
    return spark.createDataFrame([(s, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(minutes=m + 15), 10.0, sold, sold - 10.0) for s, m, sold in rows], TRADE)


def merged(spark, path, recorded, closed):
    rows = ledger.merge_into_ledger(spark, path, trades(spark, *recorded), trades(spark, *closed)).collect()
    return sorted((r.symbol, r.sell_price, r.source) for r in rows)


def lines(path):
    found = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name)) as part:
                found += part.read().splitlines()
    return found


def test_corrected_trades_replace_earlier_lines(spark, scratch):
    path = f"{scratch}/ledger"
    assert merged(spark, path, [("A", 0, 11.0)], [("A", 0, 99.0), ("B", 0, 12.0)]) == [("A", 11.0, "ledger"), ("B", 12.0, "new")]
    assert len(lines(path)) == 3 and sum(line.startswith("symbol,") for line in lines(path)) == 1
    # The same trades again, and another price for a closed one, append nothing.
    assert merged(spark, path, [("A", 0, 11.0)], [("B", 0, 13.0)]) == [("A", 11.0, "ledger"), ("B", 12.0, "new")]
    assert len(lines(path)) == 3
    # A corrected line counts, also for a trade that was closed before it was recorded.
    want = [("A", 12.0, "ledger"), ("B", 14.0, "ledger"), ("C", 9.0, "new")]
    for _ in range(2):
        assert merged(spark, path, [("A", 0, 12.0), ("B", 0, 14.0)], [("C", 0, 9.0)]) == want
    assert len(lines(path)) == 6
    # Going back to the first price is a correction like any other.
    assert merged(spark, path, [("A", 0, 11.0)], [])[0] == ("A", 11.0, "ledger")


def _tables(spark, scratch, files):
    texts = [(name, n, text) for name, body in files.items() for n, text in enumerate(body, 1)]
    rows = [(k, *one) for k, one in enumerate(texts)]
    spark.createDataFrame(rows, TABLE_SCHEMAS["ledger_lines"]).write.parquet(f"{scratch}/tables/ledger_lines.parquet")
    return f"{scratch}/tables"


def test_export_has_seven_text_columns(spark, scratch):
    tables = _tables(spark, scratch, {"recorded/a.csv": [HEADER, "A ,2024-01-02 14:30:00,2024-01-02 14:45:00,10.5,11.0,0.5\r", "B,2024-01-02 14:30:00,,1.0,,"]})
    rows = sorted(tuple(r) for r in ledger.ledger_export(spark, tables).collect())
    assert rows == [("A", "2024-01-02 14:30:00", "10.5", "2024-01-02 14:45:00", "11.0", "0.5", ""), ("B", "2024-01-02 14:30:00", "1.0", "", "", "", "")]
