"""Durable status tables, updated by merge.

The site-window status table is keyed by (site_id, window_start) and laid out
by UTC day of window_start.  Each merge rewrites only the days its batch
touches: it reads those days, replaces the rows whose key the batch carries,
writes the days into a new folder and then atomically replaces a small
pointer file that holds the table's manifest (day -> folder).  A merge that
fails before the pointer moves leaves the table as it was; readers always see
one whole version, and untouched days are never rewritten.

The current-status table (one row per site) is small and is rewritten whole
on each upsert, with the same pointer swap.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.plans.backfill import STATUS_COLUMNS

_POINTER = "_CURRENT"
_DAY = "window_day"
_DAY_US = 86_400 * 1_000_000
_STATUS_SCHEMA = (
    "site_id string, window_start timestamp, window_end timestamp, "
    "temperature_avg double, humidity_avg double, status string"
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _read_pointer(spark: SparkSession, table: str) -> str | None:
    fs, _, jvm = _fs(spark, table)
    ptr = jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}")
    if not fs.exists(ptr):
        return None
    stream = fs.open(ptr)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        text = "\n".join(lines).strip()
        if not text:
            raise ValueError(f"{table}/{_POINTER} is empty; the table's current version is unknown")
        return text
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, content: str, expected: str | None) -> None:
    """Point the table at a new version with one atomic rename.

    Refuses when the pointer no longer reads ``expected``: another merge came
    first, and its changes would be lost.
    """
    fs, _, jvm = _fs(spark, table)
    data = bytearray(content.encode("utf-8"))
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(data)
    finally:
        out.close()
    ptr = jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}")
    if _read_pointer(spark, table) != expected:
        fs.delete(tmp, False)
        raise RuntimeError(f"{table} was changed by another merge; run this one again")
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    files.rename(tmp, ptr, options)


def window_day(ts):
    """UTC day number (days since 1970-01-01) of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("int")


def status_manifest(spark: SparkSession, table: str) -> dict[int, str]:
    """The current version of the status table: UTC day number -> folder holding that day."""
    return _manifest(_read_pointer(spark, table))


def _manifest(pointer: str | None) -> dict[int, str]:
    return {int(d): v for d, v in json.loads(pointer)["days"].items()} if pointer else {}


def _day_paths(table: str, manifest: dict[int, str], days=None) -> list[str]:
    wanted = manifest.keys() if days is None else [d for d in days if d in manifest]
    return [f"{table}/{manifest[d]}/{_DAY}={d}" for d in sorted(wanted)]


def read_status_table(spark: SparkSession, table: str, days=None) -> DataFrame:
    """The current table, or only the given UTC day numbers (empty when it has none yet)."""
    paths = _day_paths(table, status_manifest(spark, table), days)
    if not paths:
        return spark.createDataFrame([], _STATUS_SCHEMA)
    return spark.read.schema(_STATUS_SCHEMA).parquet(*paths).select(*STATUS_COLUMNS)


def merge_statuses(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` (each key once) into ``table``; returns the new table contents.

    Rows of the table whose (site_id, window_start) appears in the batch are
    replaced (NULL site ids match each other); other rows are kept; new keys
    are inserted.  Only the days present in the batch are read and written:
    the anti-join and the union are planned by Spark over those days, and the
    rows are range-partitioned by (day, site, window start) before the write,
    so each task writes into one or two day folders however the rows are
    spread and a day with many rows is split across tasks.  The list of
    touched days fetched to the driver holds one number per UTC day, so its
    size is bounded by the batch's time span, not by its row count.
    """
    pointer = _read_pointer(spark, table)
    manifest = _manifest(pointer)
    b = batch.select(*STATUS_COLUMNS).withColumn(_DAY, window_day(F.col("window_start")))
    days = [r[0] for r in b.select(_DAY).distinct().collect()]
    if None in days:
        raise ValueError("window_start is part of the status key and must not be NULL")
    if not days:
        return read_status_table(spark, table)
    existing = read_status_table(spark, table, days)
    cond = existing["site_id"].eqNullSafe(b["site_id"]) & (existing["window_start"] == b["window_start"])
    kept = existing.join(b, cond, "left_anti").withColumn(_DAY, window_day(F.col("window_start")))
    merged = kept.unionByName(b).repartitionByRange(_DAY, "site_id", "window_start")
    version = f"v-{uuid.uuid4().hex}"
    merged.write.partitionBy(_DAY).parquet(f"{table}/{version}")
    manifest.update({d: version for d in days})
    _publish(spark, table, json.dumps({"days": {str(d): v for d, v in sorted(manifest.items())}}), pointer)
    return read_status_table(spark, table)


_CURRENT_SCHEMA = _STATUS_SCHEMA + ", last_alert_window_start timestamp"
_CURRENT_COLUMNS = STATUS_COLUMNS + ["last_alert_window_start"]


def read_current_status(spark: SparkSession, table: str) -> DataFrame:
    v = _read_pointer(spark, table)
    if v is None:
        return spark.createDataFrame([], _CURRENT_SCHEMA)
    return spark.read.parquet(f"{table}/{v}").select(*_CURRENT_COLUMNS)


def upsert_current_status(spark: SparkSession, table: str, statuses: DataFrame) -> DataFrame:
    """Fold new site-window statuses into the one-row-per-site current-status table.

    For every site the row with the greatest window_start wins, whether it
    comes from the table or the batch, and last_alert_window_start is the
    greater of the two.  The result is written as a new version and becomes
    current only when completely written.
    """
    from hygrotherm.plans.reports import current_site_status

    incoming = current_site_status(statuses)
    pointer = _read_pointer(spark, table)
    both = read_current_status(spark, table).unionByName(incoming)
    latest = F.max(F.struct("window_start", "window_end", "temperature_avg", "humidity_avg", "status")).alias("l")
    merged = both.groupBy("site_id").agg(latest, F.max("last_alert_window_start").alias("last_alert_window_start"))
    merged = merged.select("site_id", "l.*", "last_alert_window_start").select(*_CURRENT_COLUMNS)
    version = f"v-{uuid.uuid4().hex}"
    merged.write.parquet(f"{table}/{version}")
    _publish(spark, table, version, pointer)
    return read_current_status(spark, table)
