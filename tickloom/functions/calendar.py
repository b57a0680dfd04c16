"""US equity market calendar as column expressions.

The regular session is Monday to Friday, 09:30:00 to 16:00:00 New York time,
both ends included.  Daylight saving time is applied per instant, so the same
rule works before and after the spring and autumn clock changes.  Holidays and
early closes are not modelled.  All expressions assume a UTC session time zone
(see :func:`tickloom.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_TZ = "America/New_York"
SESSION_OPEN = "09:30:00"
SESSION_CLOSE = "16:00:00"
_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return ((h * 60 + m) * 60 + s) * 1_000_000


def ny_wall_clock(ts) -> Column:
    """New York wall-clock time of an instant (rendered as a UTC timestamp)."""
    return F.from_utc_timestamp(_col(ts), MARKET_TZ)


def ny_date(ts) -> Column:
    """New York local date of an instant: the trading date."""
    return F.to_date(ny_wall_clock(ts))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def _local_micros_of_day(ts) -> Column:
    return F.pmod(F.unix_micros(ny_wall_clock(ts)), F.lit(_MICROS_PER_DAY))


def _is_weekday(ts) -> Column:
    # dayofweek: Sunday = 1 ... Saturday = 7
    return F.dayofweek(ny_wall_clock(ts)).between(2, 6)


def in_session(ts, open_hms: str = SESSION_OPEN, close_hms: str = SESSION_CLOSE) -> Column:
    """True when the instant falls in the regular session, both ends included."""
    tod = _local_micros_of_day(ts)
    return _is_weekday(ts) & tod.between(_micros_of_day(open_hms), _micros_of_day(close_hms))


def is_session_bar_start(bar_ts, interval_minutes: int = 15,
                         open_hms: str = SESSION_OPEN, close_hms: str = SESSION_CLOSE) -> Column:
    """True for bars that start inside the session: weekday, 09:30 through 15:45 for 15-minute bars."""
    last_start = _micros_of_day(close_hms) - interval_minutes * 60_000_000
    tod = _local_micros_of_day(bar_ts)
    return _is_weekday(bar_ts) & tod.between(_micros_of_day(open_hms), last_start)
