"""Feed-quality audits: validation counts, repeats, partitions, arrival lag, registry checks.

Everything here is a grouped aggregate whose keys spread the work (records,
offsets, minutes, hours), so partial aggregation runs before each shuffle.
Registry tables (sites) are joined after aggregation, when both sides are
small; the planner picks broadcast or shuffle from their measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.config import METRICS
from hygrotherm.functions.quantiles import nearest_rank
from hygrotherm.session import materialize
from hygrotherm.functions.timeparse import floor_time, seconds_between
from hygrotherm.operators.sequences import session_bursts


def payload_validation(ingested: DataFrame) -> DataFrame:
    """Records per metric and first validation failure (NULL reason = valid)."""
    return ingested.groupBy("metric", "reason").agg(F.count(F.lit(1)).alias("record_count"))


def _distinct_records(feeds: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with its number of table copies.

    Copies of a record are identical rows, so any copy's columns represent it.
    """
    return feeds.groupBy("topic", "kafka_partition", "kafka_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("broker_ts").alias("broker_ts"),
        F.first("value").alias("value"),
    )


def duplicate_message_audit(feeds: DataFrame) -> DataFrame:
    """Per topic: rows, distinct records, exported-twice rows and producer-retry copies."""
    recs = _distinct_records(feeds)
    agg = recs.groupBy("topic").agg(
        F.sum("copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
        F.count_distinct(F.col("value")).alias("distinct_payloads"),
    )
    return agg.select(
        "topic", "total_rows", "distinct_records",
        (F.col("total_rows") - F.col("distinct_records")).alias("repeated_rows"),
        "null_payloads", "distinct_payloads",
        (F.col("distinct_records") - F.col("null_payloads") - F.col("distinct_payloads")).alias("retry_copies"),
    )


def partition_lag_report(feeds: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, offset holes, arrival span, repeated rows."""
    recs = _distinct_records(feeds)
    agg = recs.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
        F.sum("copies").cast("long").alias("table_rows"),
    )
    return agg.select(
        "topic", "kafka_partition", "record_count", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("record_count")).alias("missing_offsets"),
        "first_broker_ts", "last_broker_ts",
        (F.col("table_rows") - F.col("record_count")).alias("duplicate_rows"),
    )


def feed_volume_by_minute(ingested: DataFrame) -> DataFrame:
    """Records, invalid records and distinct reporting sites per metric and arrival minute."""
    return ingested.groupBy("metric", floor_time(F.col("broker_ts"), 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(~F.col("valid")).alias("invalid_count"),
        F.count_distinct("site_id").alias("distinct_sites"),
    )


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading (metric, site, event time, value; NULLs equal).

    Keeps the earliest delivered copy (broker_ts, then partition, offset) and
    counts the copies.  With a watermark on event_ts the same aggregate runs
    as a stream and emits each reading once its event time passes the
    watermark.
    """
    first = F.min(F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("first")
    agg = readings.where(F.col("event_ts").isNotNull()).groupBy("metric", "site_id", "event_ts", "value").agg(
        first, F.count(F.lit(1)).alias("copies")
    )
    return agg.select(
        "metric", "site_id", "event_ts", "value",
        F.col("first.broker_ts").alias("broker_ts"),
        F.col("first.kafka_partition").alias("kafka_partition"),
        F.col("first.kafka_offset").alias("kafka_offset"),
        "copies",
    )


def arrival_lag_profile(readings: DataFrame, delay_s: float = 20.0) -> DataFrame:
    """Arrival delay (broker time minus event time) per metric and site.

    p50 and p99 are exact nearest-rank percentiles computed with a
    distributed sort, so a site holding most of the readings is split over
    many tasks instead of being collected into one.
    """
    lagged = readings.where(F.col("event_ts").isNotNull()).select(
        "metric", "site_id", seconds_between(F.col("broker_ts"), F.col("event_ts")).alias("lag_s")
    )
    # The counts, the range sampling and the sorted pass all read these
    # narrow rows, so the payloads are decoded once.
    lagged = materialize(lagged)
    stats = lagged.groupBy("metric", "site_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("lag_s") > delay_s).alias("late_count"),
        F.count_if(F.col("lag_s") < 0).alias("early_count"),
        F.max("lag_s").alias("max_lag_s"),
    )
    q = nearest_rank(lagged, ["metric", "site_id"], "lag_s", {"p50_lag_s": 0.5, "p99_lag_s": 0.99}).select(
        F.col("metric").alias("q_metric"), F.col("site_id").alias("q_site_id"), "p50_lag_s", "p99_lag_s"
    )
    cond = (stats["metric"] == q["q_metric"]) & stats["site_id"].eqNullSafe(q["q_site_id"])
    return stats.join(q, cond, "left").select(
        "metric", "site_id", "reading_count", "late_count", "early_count", "max_lag_s", "p50_lag_s", "p99_lag_s",
    )


def _strip_ws(c):
    return F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")


def unknown_site_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Site ids in the feeds that are not registered, with a suggested registered id.

    The suggestion is the registered id equal to the feed id after trimming
    spaces and tabs and upper-casing.  Readings are counted first, so the
    registry joins only the small per-site table.
    """
    counts = readings.groupBy("metric", "site_id").agg(F.count(F.lit(1)).alias("reading_count"))
    reg = sites.select("site_id")
    unknown = counts.join(reg, "site_id", "left_anti")
    sugg = reg.select(F.col("site_id").alias("suggested_site_id"))
    return unknown.join(
        sugg, F.upper(_strip_ws(unknown["site_id"])) == sugg["suggested_site_id"], "left"
    ).select("metric", "site_id", "reading_count", "suggested_site_id")


def _registry_by_metric(sites: DataFrame) -> DataFrame:
    metrics = F.array(*[F.lit(m.name) for m in METRICS])
    return sites.withColumn("metric", F.explode(metrics))


def silent_sites(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Active registered sites without a single usable reading of a metric."""
    heard = (
        readings.where(F.col("value").isNotNull() & F.col("event_ts").isNotNull() & F.col("site_id").isNotNull())
        .groupBy("site_id", "metric").agg(F.count(F.lit(1)).alias("n"))
        .select("site_id", "metric")
    )
    active = _registry_by_metric(sites.where(F.col("retired_on").isNull()))
    return active.join(heard, ["site_id", "metric"], "left_anti").select("site_id", "metric", "site_name")


def retired_site_readings(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Readings dated (UTC) after their site's registry retirement date."""
    from hygrotherm.functions.timeparse import utc_date

    retired = sites.where(F.col("retired_on").isNotNull()).select("site_id", "retired_on")
    return (
        readings.where(F.col("event_ts").isNotNull())
        .join(retired, "site_id")
        .where(utc_date(F.col("event_ts")) > F.col("retired_on"))
        .select("metric", "kafka_partition", "kafka_offset", "site_id", "event_ts", "value", "retired_on")
    )


def data_completeness(readings: DataFrame, sites: DataFrame, slot_s: int = 5) -> DataFrame:
    """Share of each hour's slots in which a registered site reported a metric.

    Slots with data are counted after reducing readings to distinct
    (metric, site, slot) keys, so the hot site adds at most one row per slot.
    Hours are those in which the metric has any reading; every registered
    site appears for each such hour, with zero when it was silent.
    """
    usable = readings.where(F.col("value").isNotNull() & F.col("event_ts").isNotNull())
    slots = usable.select(
        "metric", "site_id",
        floor_time(F.col("event_ts"), slot_s).alias("slot"),
    ).distinct()
    per_hour = slots.groupBy("metric", "site_id", floor_time(F.col("slot"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("slots_with_data")
    )
    hours = usable.select("metric", floor_time(F.col("event_ts"), 3600).alias("hour_start")).distinct()
    grid = _registry_by_metric(sites.select("site_id")).join(hours, "metric")
    per_slot_hour = 3600 // slot_s
    return grid.join(per_hour, ["metric", "site_id", "hour_start"], "left").select(
        "site_id", "metric", "hour_start",
        F.coalesce(F.col("slots_with_data"), F.lit(0)).cast("long").alias("slots_with_data"),
        (F.coalesce(F.col("slots_with_data"), F.lit(0)) / F.lit(float(per_slot_hour))).alias("completeness"),
    )


def site_uptime_daily(readings: DataFrame, sites: DataFrame, gap_s: float = 30.0) -> DataFrame:
    """Per registered site and UTC day: time covered by reading sessions of each metric and of both at once.

    A metric is up at a site from each usable reading until the next one,
    as long as the silence is at most ``gap_s``, and for ``gap_s`` after the
    last reading of a session (sessions as in ``session_bursts``, cut per
    site and metric).  Sessions are split at UTC midnights; per (site, day)
    the starts and ends of the pieces are swept in time order with a running
    count of metrics up, and the time with both up is the site's uptime.
    Sessions of one metric never overlap and each lasts at least ``gap_s``,
    so a site-day holds at most 2 x 86400 / ``gap_s`` pieces however many
    readings the site sends: one shuffle on (site, day) for the sweep and its
    totals.  ``uptime_share`` is the uptime over the whole day.  Days on
    which a site sent no usable reading have no row.
    """
    day_us = 86_400 * 1_000_000
    usable = readings.where(F.col("value").isNotNull() & F.col("event_ts").isNotNull() & F.col("site_id").isNotNull())
    usable = usable.join(sites.select("site_id"), "site_id", "left_semi")
    sessions = session_bursts(usable, gap_s, keys=("metric", "site_id"))
    start = F.unix_micros(F.col("session_start"))
    end = F.unix_micros(F.col("session_end"))
    day = F.explode(F.sequence(F.floor(start / F.lit(day_us)), F.floor((end - F.lit(1)) / F.lit(day_us))))
    pieces = sessions.select("metric", "site_id", start.alias("s"), end.alias("e"), day.alias("day")).select(
        "metric", "site_id", "day",
        F.greatest(F.col("s"), F.col("day") * F.lit(day_us)).alias("ps"),
        F.least(F.col("e"), (F.col("day") + F.lit(1)) * F.lit(day_us)).alias("pe"),
    )
    events = pieces.select(
        "metric", "site_id", "day", F.col("ps").alias("ts"), F.lit(1).alias("delta"),
        (F.col("pe") - F.col("ps")).alias("piece_us"),
    ).unionByName(pieces.select(
        "metric", "site_id", "day", F.col("pe").alias("ts"), F.lit(-1).alias("delta"), F.lit(0).cast("long").alias("piece_us"),
    ))
    w = Window.partitionBy("site_id", "day").orderBy("ts", "delta")
    swept = events.select(
        "metric", "site_id", "day", "piece_us",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("up"),
        (F.lead("ts").over(w) - F.col("ts")).alias("until_next"),
    )

    def total_s(us, name):
        return (F.coalesce(F.sum(us), F.lit(0)) / F.lit(1_000_000.0)).alias(name)

    out = swept.groupBy("site_id", "day").agg(
        total_s(F.when(F.col("metric") == "temperature", F.col("piece_us")), "temperature_up_s"),
        total_s(F.when(F.col("metric") == "humidity", F.col("piece_us")), "humidity_up_s"),
        total_s(F.when(F.col("up") == 2, F.col("until_next")), "both_up_s"),
    )
    return out.select(
        "site_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        "temperature_up_s", "humidity_up_s", "both_up_s",
        (F.col("both_up_s") / F.lit(86_400.0)).alias("uptime_share"),
    )

