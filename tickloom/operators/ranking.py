"""Top-k selection.

Ties go to the lower symbol, and rows with a missing or NaN score never rank
(Spark orders NaN above every number).  Per-cycle ranking uses a window with a
``rank <= k`` filter, which Spark plans as a partial ``WindowGroupLimit`` before
the shuffle, so a cycle holding many candidates is cut to k rows per task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import finite_or_null
from tickloom.session import ensure_checkpoint_dir


def _ranked(df: DataFrame, score: str) -> DataFrame:
    return df.where(finite_or_null(score).isNotNull())


def top_k(scored: DataFrame, score: str = "score", k: int = 3, tie: str = "symbol") -> DataFrame:
    """The k rows with the highest score, with rank 1..k (ties by ``tie`` ascending)."""
    w = Window.orderBy(F.desc(score), F.asc(tie))
    top = _ranked(scored, score).orderBy(F.desc(score), F.asc(tie)).limit(k)
    # At most k rows reach this window: a single-partition window over k rows.
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_per_group(scored: DataFrame, group: str, score: str = "score", k: int = 3,
                    tie: str = "symbol") -> DataFrame:
    """Per group, the k highest scores with rank 1..k (ties by ``tie`` ascending)."""
    w = Window.partitionBy(group).orderBy(F.desc(score), F.asc(tie))
    return (_ranked(scored, score)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def newest_per_symbol(df: DataFrame, order_col: str = "bar_ts", key: str = "symbol") -> DataFrame:
    """Each symbol's newest row (a partial window-group-limit keeps one row per task and symbol)."""
    w = Window.partitionBy(key).orderBy(F.desc(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def equal_groups(df: DataFrame, order: list[str], groups: int, out: str = "group") -> DataFrame:
    """Cut the order of all rows into groups 1 to ``groups`` whose sizes differ by at most one, larger ones first.

    ``order`` must tell all rows apart.  Rows are sorted across partitions and numbered within them; only
    the partitions' row counts are added up in one place, so no task holds the whole order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The upper bits of the id tell the sorted partition, the lower 33 the place in it.
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    placed = ids.withColumn("_part", F.shiftright("_id", 33)).withColumn("_at", F.col("_id").bitwiseAND((1 << 33) - 1))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    size, larger = F.floor(F.col("_all") / groups), F.col("_all") % groups
    place, in_larger = F.col("_start") + F.col("_at"), larger * (size + 1)
    group = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - in_larger) / F.greatest(size, F.lit(1))))
    return placed.join(F.broadcast(starts), "_part").withColumn(out, (group + 1).cast("int")).select(*df.columns, out)
