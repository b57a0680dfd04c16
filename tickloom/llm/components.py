"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.llm.skew import HEAVY_GROUPS


def _with_least(edges: DataFrame, least: DataFrame, many: float) -> DataFrame:
    """The distinct edges a, b with ``m`` of their node a from ``least``.

    Edges of nodes whose ``degree`` is above ``many`` are dealt over all tasks, and get their ``m``
    by a broadcast.
    """
    heavy = least.where(F.col("degree") > many).select("a", F.col("m").alias("known"))
    dealt = (edges.join(F.broadcast(heavy), "a", "left")
             .withColumn("at", F.when(F.col("known").isNull(), F.col("a")).otherwise(F.xxhash64("a", "b")))
             .repartition("at").distinct())
    return (dealt.join(least.select(F.col("a").alias("at"), "m"), "at", "left")
            .select("a", "b", F.coalesce("known", "m").alias("m")))


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns a, b) to the smallest node it is connected with.

    Returns columns node, root.  Each step replaces a node's edges by edges to its smallest
    neighbour, so the edge count never grows and a chain of n nodes takes about log n steps.
    The edges are checkpointed after every step.  The steps end as soon as every node has either
    one smaller neighbour or only larger ones.
    """
    now = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
           .where("a <> b").distinct().checkpoint())
    while True:
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        seen = Observation()
        least = (now.select(ends.alias("end")).select("end.*").groupBy("a")
                 .agg(F.min("b").alias("m"), F.max(F.when(F.col("b") < F.col("a"), F.col("b"))).alias("below"),
                      F.count_if(F.col("b") > F.col("a")).alias("degree"))
                 .observe(seen, F.count_if((F.col("below") != F.col("m")) | F.col("below").isNotNull() & (F.col("degree") > 0)).alias("open"),
                          F.sum("degree").alias("edges"))
                 .checkpoint())
        if not seen.get.get("open"):
            return least.select(F.col("a").alias("node"), F.least("a", "m").alias("root"))
        many = seen.get["edges"] / HEAVY_GROUPS
        large = (_with_least(now.select(F.col("b").alias("a"), F.col("a").alias("b")), least, many)
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        small = _with_least(large, large.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("degree")), many)
        now = small.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).checkpoint()
