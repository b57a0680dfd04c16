"""Drop rows that surely find no partner before a join shuffles them.

The wanted keys are hashed into a filter of fixed size, which is broadcast.  It never misses a
wanted key and lets a few others through, the more the more keys there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits: 16 million bits, however many keys there are.
FILTER_WORDS = 1 << 18


def marked(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_hit``: false only for rows whose keys are surely not in ``wanted``."""
    code = F.xxhash64(*keys)
    keyed = lambda df: df.withColumn("_code", code).withColumn("_word", F.pmod(F.shiftright("_code", 6), F.lit(FILTER_WORDS)))
    # Three bits of one word: few other keys share them all until there are millions of keys.
    bits = F.expr(" | ".join(f"shiftleft(1L, cast(shiftright(_code, {at}) & 63 as int))" for at in (0, 24, 30)))
    words = keyed(wanted.select(*keys)).groupBy("_word").agg(F.bit_or(bits).alias("_bits"))
    return (keyed(rows).join(F.broadcast(words), "_word", "left")
            .withColumn("_hit", F.coalesce(F.col("_bits").bitwiseAND(bits) == bits, F.lit(False))))


def possible(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose keys are in ``wanted`` (nulls match), and few others.  ``rows`` are not shuffled."""
    return marked(rows, wanted, keys).where("_hit").select(*rows.columns)


def without(rows: DataFrame, unwanted: DataFrame, keys: list[str]) -> DataFrame:
    """A left-anti join that shuffles only the rows that may have to go.

    Both tables are read twice, so they should be stored or cheap.
    """
    told = marked(rows, unwanted, keys)
    kept = told.where("not _hit").select(*rows.columns)
    return kept.unionByName(told.where("_hit").select(*rows.columns).join(unwanted, keys, "left_anti").select(*rows.columns))
