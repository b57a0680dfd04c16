"""Text forms used by the trade ledger."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ledger's time format: UTC, whole seconds (fractions are cut, not rounded).
LEDGER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The wide snapshot files' time format for bar starts.
SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss+00:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ledger_time_text(ts) -> Column:
    """Instant as ``yyyy-MM-dd HH:mm:ss`` in UTC (session time zone must be UTC)."""
    return F.date_format(_col(ts), LEDGER_TIME_FORMAT)


def double_text(c, null_as: str | None = "") -> Column:
    """Decimal text of a double that parses back to the identical double."""
    text = _col(c).cast("string")
    return text if null_as is None else F.coalesce(text, F.lit(null_as))
