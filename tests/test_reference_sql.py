"""Every job with a reference SQL text gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root

STREAM_CASES = [
    ("streaming.prints", "stream_dedup_prints", "STREAM_DEDUP_PRINTS_SQL"),
    ("streaming.prints", "stream_quote_prices", "STREAM_QUOTE_PRICES_SQL"),
    ("streaming.features", "stream_bar_features", None),
    ("streaming.trading", "stream_cycle_picks", "STREAM_CYCLE_PICKS_SQL"),
    ("streaming.trading", "stream_trade_ledger", "STREAM_TRADE_LEDGER_SQL"),
    ("streaming.trading", "stream_position_close_out", "STREAM_POSITION_CLOSE_OUT_SQL"),
    ("streaming.trading", "stream_ledger_ingest", None),
    ("streaming.prints", "stream_tick_bars", None),
]

# Reference SQL of a stream that lives with its batch twin.
STREAM_TWINS = {
    "stream_bar_features": ("plans.features", "STREAM_BAR_FEATURES_SQL"),
    "stream_ledger_ingest": ("plans.ledger", "LEDGER_CONSOLIDATE_SQL"),
    "stream_tick_bars": ("plans.prints", "TICK_BAR_BUILD_SQL"),
}


def _folders():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        return []
    return [f for f in ("odd", "sf0.001") if os.path.isdir(os.path.join(root, f))]


@pytest.fixture(scope="module", params=_folders() or ["sf0.001"])
def tables(request):
    return os.path.join(data_root(), request.param)


def _load(module: str, name: str):
    return getattr(importlib.import_module(f"tickloom.{module}"), name)


@pytest.mark.parametrize("module,job,sql", STREAM_CASES, ids=[c[1] for c in STREAM_CASES])
def test_stream_matches_reference_sql(spark, tables, module, job, sql):
    if sql is None:
        twin_module, sql = STREAM_TWINS[job]
        text = _load(twin_module, sql)
    else:
        text = _load(module, sql)
    assert_same(_load(module, job)(spark, tables), duck(tables), text)
