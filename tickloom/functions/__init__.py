"""Column expressions: price validity, the US market calendar and ledger text formats."""

from tickloom.functions.calendar import (
    in_session,
    is_session_bar_start,
    ny_date,
    ny_wall_clock,
    utc_date,
)
from tickloom.functions.formats import double_text, ledger_time_text
from tickloom.functions.prices import finite_or_null, is_valid_price, nan_to_null, resolve_price

__all__ = [
    "double_text",
    "finite_or_null",
    "in_session",
    "is_session_bar_start",
    "is_valid_price",
    "ledger_time_text",
    "nan_to_null",
    "ny_date",
    "ny_wall_clock",
    "resolve_price",
    "utc_date",
]
