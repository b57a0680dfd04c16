"""Joins of rows with per-group facts when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most groups ever broadcast.  Any other group holds under 1/1024 of all rows.
HEAVY_GROUPS = 1024


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Add to each row the columns of its group (``groups`` has one row per ``key``).

    The largest groups by ``size`` are broadcast, a number fixed in advance, so their rows are
    never shuffled to one task; the other rows meet their groups in a shuffle join.  Rows without
    a group are left out.  ``rows`` is read twice, so it should be stored or cheap.
    """
    heavy = groups.orderBy(F.desc(size), key).limit(HEAVY_GROUPS)
    hot = rows.join(F.broadcast(heavy), key)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(groups, key)
    return hot.unionByName(rest)
