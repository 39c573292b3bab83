"""Batch status backfill: every site-window status from whole feed tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.config import DEFAULT_WINDOW, STANDARD_BANDS, Bands, WindowSpec
from hygrotherm.operators.conditions import classify_status
from hygrotherm.operators.readings import normalize_readings
from hygrotherm.operators.windows import align_metrics
from hygrotherm.session import materialize
from hygrotherm.sources.tables import read_feeds

STATUS_COLUMNS = ["site_id", "window_start", "window_end", "temperature_avg", "humidity_avg", "status"]


def readings_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Normalized readings of both feed tables under ``base``."""
    return normalize_readings(read_feeds(spark, base))


def site_window_status(readings: DataFrame, window: WindowSpec = DEFAULT_WINDOW, bands: Bands = STANDARD_BANDS) -> DataFrame:
    """Status of every site and window that holds a reading of either metric."""
    return classify_status(align_metrics(readings, window), bands)


def status_backfill(spark: SparkSession, base: str, window: WindowSpec = DEFAULT_WINDOW,
                    bands: Bands = STANDARD_BANDS) -> DataFrame:
    """Statuses computed from the whole feed tables under ``base``."""
    return site_window_status(readings_from_tables(spark, base), window, bands)


def write_status_table(statuses: DataFrame, path: str, start: datetime | None = None, end: datetime | None = None) -> None:
    """Write statuses as a Parquet table partitioned by UTC day of window_start.

    Replaces what the table holds for windows that start from ``start`` up to
    before ``end``, and nothing else; statuses outside that span are not
    written.  Without a span it is that of the statuses themselves.  A caller
    that computes part of a feed should give the span whose windows are
    complete, as those at its edges lack readings.  Rows are range-partitioned
    by (day, site, window start) before the write, so each task writes into one
    or two day folders and a day with many rows is split across tasks.
    """
    spark = statuses.sparkSession
    ts = F.col("window_start")
    if start is not None:
        statuses = statuses.where(ts >= F.lit(start))
    if end is not None:
        statuses = statuses.where(ts < F.lit(end))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        statuses = materialize(statuses)
        first, last = statuses.agg(F.min(ts), F.max(ts)).first()
        if first is None and (start is None or end is None):
            return
        inside = (ts >= F.lit(first if start is None else start)) & (
            ts <= F.lit(last) if end is None else ts < F.lit(end)
        )
        # The days to be rewritten keep their other windows; they are read before the write replaces them.
        table = spark.read.parquet(path)
        days = {r[0] for r in statuses.select(_day(ts)).union(table.where(inside).select("day")).distinct().collect()}
        old = table.where(F.col("day").isin(days) & ~inside).select(*STATUS_COLUMNS)
        statuses = statuses.select(*STATUS_COLUMNS).unionByName(materialize(old))
        # Days that keep no window at all are replaced by empty ones.
        for day in days - {r[0] for r in statuses.select(_day(ts)).distinct().collect()}:
            statuses.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={day}")
    (
        statuses.withColumn("day", _day(ts))
        .repartitionByRange("day", "site_id", "window_start")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def _day(ts: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
