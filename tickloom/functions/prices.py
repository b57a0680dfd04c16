"""Price hygiene as column expressions.

Feeds deliver NaN, infinities, zero and negative "bad prints"; Spark sorts NaN
above every number and would let it win a top-k, so every price passes through
one of these before it is compared or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value (including NULL) is kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c) -> Column:
    """NaN and +/-infinity become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def is_valid_price(c) -> Column:
    """A usable trade price: present, finite and above zero."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(_INF))


# The three quote fields in the order a price is taken from them: the last
# trade price, then the regular-market price, then the last one-minute close.
PRICE_FALLBACK_ORDER = ("last_price", "market_price", "minute_close")


def resolve_price(fields=PRICE_FALLBACK_ORDER) -> tuple[Column, Column]:
    """(price, source): the first field that is non-null and finite, and its name."""
    cleaned = [finite_or_null(f) for f in fields]
    price = F.coalesce(*cleaned)
    source = F.lit(None).cast("string")
    for name, value in reversed(list(zip(fields, cleaned))):
        source = F.when(value.isNotNull(), F.lit(name)).otherwise(source)
    return price, source
