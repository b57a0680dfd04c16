"""Rows without a partner are dropped before a join, and no others."""

from __future__ import annotations

from tickloom.operators.prefilter import possible, without

ROWS = "id long, name string"


def test_possible_rows_and_the_rest(spark):
    rows = spark.createDataFrame([(k, str(k % 7)) for k in range(3000)] + [(5, "5"), (None, "x")], ROWS)
    some = spark.createDataFrame([(k, str(k % 7)) for k in range(0, 3000, 50)] + [(9999, "1"), (None, "x")], ROWS)
    hit = [tuple(r) for r in possible(rows, some, ["id", "name"]).collect()]
    assert {tuple(r) for r in some.collect()} - {(9999, "1")} <= set(hit) and len(hit) < 100
    left = sorted(r["id"] or -1 for r in without(rows, some, ["id"]).collect())
    # A null id equals no other in a join, so it stays.
    assert left == sorted([-1, 5] + [k for k in range(3000) if k % 50])
    assert possible(rows, some.limit(0), ["id"]).count() == 0 and without(rows, some.limit(0), ["id"]).count() == 3002
