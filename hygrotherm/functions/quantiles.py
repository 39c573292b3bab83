"""Exact nearest-rank percentiles without collecting a group into one task.

The values are range-partitioned by (group, value) — Spark samples the keys,
so a group holding most rows is split across many partitions — and sorted
within each partition.  A small table of per-(group, partition) counts gives
every row its rank inside its group, and the rows at the wanted ranks are
kept.  Nothing proportional to a group's size is held in memory.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.session import materialize


def _target_rank(n, p: float):
    """ceil(n * p) in exact integer arithmetic (p read as the decimal it is written as)."""
    frac = Fraction(Decimal(str(p)))
    num, den = frac.numerator, frac.denominator
    return F.greatest(F.lit(1).cast("long"), F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)))


def nearest_rank(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                 partitions: int | None = None) -> DataFrame:
    """Per group of ``keys``: for each name -> p, the smallest value with at least p of the group at or below it.

    NULL values are ignored; NULL keys form their own group.  Returns one row
    per group with one column per name.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.where(F.col(value).isNotNull()).select(*keys, value)
    ordered = (
        base.repartitionByRange(n_parts, *keys, value)
        .sortWithinPartitions(*keys, value)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)

    # Rows of one group are contiguous inside a partition: its rank there is
    # _pos - first _pos + 1; earlier partitions hold `before` rows of the group.
    pieces = ordered.groupBy(*keys, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    wall = Window.partitionBy(*keys)
    pieces = pieces.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_pid").alias("_ppid"), "_first",
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(wall).alias("_n"),
    )
    cond = ordered["_pid"] == pieces["_ppid"]
    for i, k in enumerate(keys):
        cond = cond & ordered[k].eqNullSafe(pieces[f"_k{i}"])
    ranked = ordered.join(pieces, cond).select(
        *keys, value, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("_rank"), "_n",
    )
    picks = [F.max(F.when(F.col("_rank") == _target_rank(F.col("_n"), p), F.col(value))).alias(name)
             for name, p in probs.items()]
    wanted = None
    for p in probs.values():
        c = F.col("_rank") == _target_rank(F.col("_n"), p)
        wanted = c if wanted is None else wanted | c
    return ranked.where(wanted).groupBy(*keys).agg(*picks)
