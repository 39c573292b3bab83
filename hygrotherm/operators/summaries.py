"""Hourly summaries of bounded size that answer questions about any span of hours.

A summary holds a count, a sketch of the distinct sites and a sketch of the
values' order.  Summaries merge, so new records, late ones included, add
their own instead of changing old ones, and a span is answered by merging what
is stored for its hours.  Readings are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.functions.timeparse import floor_time
from hygrotherm.operators.regions import region_code

# Distinct counts err by about 0.8 %, ranks by about 0.25 %, well within 5 % and 1 %.
SITE_SKETCH_SIZE = 14
VALUE_SKETCH_SIZE = 2000
HOUR = "interval 1 hour"


def summarize_hours(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """One summary per metric, region and hour of the registered sites' readings that have a value and a time."""
    registry = sites.select("site_id", region_code(F.col("region")).alias("region"))
    usable = readings.where("value is not null and event_ts is not null").join(registry, "site_id")
    return usable.groupBy("metric", "region", floor_time(F.col("event_ts"), 3600).alias("hour_start")).agg(
        F.count("*").alias("value_count"),
        F.hll_sketch_agg("site_id", SITE_SKETCH_SIZE).alias("sites"),
        F.kll_sketch_agg_double("value", VALUE_SKETCH_SIZE).alias("values"),
    )


def add_summaries(summaries: DataFrame, folder: str, run: str) -> None:
    """Store the summaries of one run's records beside those of other runs.

    ``run`` names the records: running again with the same name replaces what
    that run stored, so a repeated run counts nothing twice.
    """
    summaries.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/run={run}")


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored summaries of all runs."""
    return spark.read.parquet(folder).drop("run")


def summaries_over_span(stored: DataFrame, hours: int = 3) -> DataFrame:
    """What the last ``hours`` hours held, for each metric, region and hour with readings.

    value_count is exact; reporting_sites is an estimate; p50 and p95 are
    values that occur in the span.
    """
    last = F.col("hour_start") + F.expr(HOUR) * (hours - 1)
    spans = stored.withColumn("hour", F.explode(F.sequence(F.col("hour_start"), last, F.expr(HOUR))))
    keys = ["metric", "region", "hour"]
    merged = spans.groupBy(*keys).agg(
        F.sum("value_count").alias("value_count"),
        F.hll_union_agg("sites").alias("sites"),
        F.kll_merge_agg_double("values").alias("values"),
        F.bool_or(F.col("hour_start") == F.col("hour")).alias("has_readings"),
    )
    return merged.where("has_readings").select(
        "metric",
        "region",
        F.col("hour").alias("hour_start"),
        "value_count",
        F.hll_sketch_estimate("sites").alias("reporting_sites"),
        F.kll_sketch_get_quantile_double("values", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("values", F.lit(0.95)).alias("p95"),
    )
