"""Session settings and durable scratch locations."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def build_session(app_name: str = "hygrotherm", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE, no web UI."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def durable_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    If the session names none, the SparkContext's checkpoint directory is
    used; failing that, a folder under the SQL warehouse, but only in local
    mode: on a cluster that may be a disk of one machine, so an error says what
    to set.  The chosen folder is also installed as the SparkContext
    checkpoint directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hygrotherm_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`durable_dir` for one job's output."""
    return f"{durable_dir(spark).rstrip('/')}/hygrotherm/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the durable checkpoint folder and cut its lineage.

    Used where a result is read twice and both reads must see the same rows
    in the same partitions; a lost executor then re-reads the checkpoint
    instead of recomputing upstream stages.
    """
    durable_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows that one task of a large shuffle takes at most, on average.
ROWS_PER_TASK = 500_000


def deal_out(df: DataFrame, rows: int, *keys: str | Column, ordered: bool = False) -> DataFrame:
    """``df`` dealt out by ``keys``, or in their order, over as many tasks as about ``rows`` rows need.

    The session's number of shuffle partitions holds until tasks would get more than ``ROWS_PER_TASK`` rows.
    """
    deal = df.repartitionByRange if ordered else df.repartition
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return deal(tasks, *keys)
    return deal(*keys)
