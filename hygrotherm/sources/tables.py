"""Loading the monitoring tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.config import FEED_TABLES, METRICS

# Columns of a raw feed table: one message-log record per row.
FEED_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, key binary, value binary"
)
FEED_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "broker_ts", "key", "value"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_feed(spark: SparkSession, base: str, metric: str) -> DataFrame:
    """One raw feed table with its metric name added as a literal column."""
    df = read_table(spark, base, FEED_TABLES[metric])
    return df.select(F.lit(metric).alias("metric"), *FEED_COLUMNS)


def read_feeds(spark: SparkSession, base: str, partitions: int | None = None) -> DataFrame:
    """Both raw feed tables, every record, with a ``metric`` column.

    Payloads are decoded in the scan tasks.  For a small input stored as a few
    large row groups, ``partitions`` deals the records out over more tasks first.
    """
    out = None
    for m in METRICS:
        df = read_feed(spark, base, m.name)
        out = df if out is None else out.unionByName(df)
    return out.repartition(partitions) if partitions else out


def read_feeds_with_places(spark: SparkSession, base: str) -> DataFrame:
    """Both raw feed tables with each row's own place: ``file`` (path inside its table) and ``row_index``."""
    out = None
    for metric, table in FEED_TABLES.items():
        file = F.substring_index("_metadata.file_path", f"{table}.parquet", -1)
        df = read_table(spark, base, table).select(
            F.lit(metric).alias("metric"), *FEED_COLUMNS, file.alias("file"), F.col("_metadata.row_index").alias("row_index")
        )
        out = df if out is None else out.unionByName(df)
    return out


def read_sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def read_band_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "band_profiles")


def read_goods_checks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "goods_checks")
