"""Session conventions shared by every job.

All jobs interpret and render times in UTC, and keep the tables they write,
their streaming checkpoints and their fitted models under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Nothing is ever written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: bar times, dates and text forms are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (raises if unset)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable location under the shared folder, for tables a job maintains across runs."""
    return "/".join([shared_root(spark), "tickloom", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location under the shared folder for one run of a job."""
    return work_path(spark, *parts, "run-" + uuid.uuid4().hex[:12])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_path(spark, "lineage"))


def table_path_for(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job keeps the table ``name`` it derives from the inputs in ``tables_dir``.

    Stable for a given input folder, so a rerun replaces (not duplicates) the
    table, and separate input folders never share output.
    """
    import hashlib

    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "tables", name, digest)
