"""From raw feed records to typed readings: decode, normalize, validate.

All three are row-wise projections (no shuffle), so they run inside the scan
stage and work identically on tables and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrotherm.config import METRICS, SITE_FIELD, TIME_FIELD
from hygrotherm.functions.payload import decode_payload, parse_payload, payload_text, top_level_fields
from hygrotherm.functions.timeparse import parse_event_time

DECODED_COLUMNS = ["metric", "kafka_partition", "kafka_offset", "site_raw", "value", "timestamp_text"]
READING_COLUMNS = ["metric", "kafka_partition", "kafka_offset", "broker_ts", "site_id", "value", "event_ts"]


def _computed_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """``df`` with ``column`` as ``name``, computed once per row however often later steps refer to it.

    A plain column would be copied into every filter and expression that uses
    it, and computed again in each; the output of ``explode`` is not.
    """
    return df.select("*", F.explode(F.array(column)).alias(name))


def decode_fields(feeds: DataFrame) -> DataFrame:
    """Feed records (with ``metric``) plus is_object, site_raw, value, timestamp_text.

    All input columns are kept, so callers can project what they need and
    Catalyst prunes the rest.
    """
    texts = feeds.withColumn("payload_text", payload_text(F.col("value")))
    parsed = _computed_once(texts, "parsed", parse_payload(F.col("payload_text")))
    d = decode_payload(F.col("payload_text"), F.col("metric"), F.col("parsed"))
    return parsed.select(
        *[F.col(c) for c in feeds.columns if c != "value"],
        F.col("value").alias("payload"),
        d["is_object"].alias("is_object"),
        d["site_raw"].alias("site_raw"),
        d["value"].alias("value"),
        d["timestamp_text"].alias("timestamp_text"),
    )


def decode_readings(feeds: DataFrame) -> DataFrame:
    """Parse each record's JSON payload with the fixed per-metric schema.

    One row per record, repeats included.  Payloads that are not a single JSON
    object (NULL, empty, truncated, arrays, plain text, invalid UTF-8) give
    NULL fields, never an error.
    """
    return decode_fields(feeds).select(*DECODED_COLUMNS)


def _normalize(decoded: DataFrame) -> DataFrame:
    v = F.col("value")
    finite = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    typed = decoded.withColumn("site_id", F.col("site_raw")).withColumn("value", finite)
    return _computed_once(typed, "event_ts", parse_event_time(F.col("timestamp_text")))


def normalize_readings(feeds: DataFrame) -> DataFrame:
    """Readings: metric, source position, arrival time, site, finite value, UTC event time.

    The site id is kept exactly as sent; NaN and infinite values become NULL;
    the event time is the timestamp text parsed as strict ISO-8601 (see
    :func:`hygrotherm.functions.timeparse.parse_event_time`).
    """
    return _normalize(decode_fields(feeds)).select(*READING_COLUMNS)


def validated_readings(feeds: DataFrame) -> DataFrame:
    """Readings with ``valid`` and the first failure ``reason``, plus the raw payload.

    Reasons, in precedence order: not_json, no_site, bad_value, bad_time.
    Unregistered sites and untrimmed ids are valid.
    """
    r = _normalize(decode_fields(feeds))
    reason = (
        F.when(~F.col("is_object"), "not_json")
        .when(F.col("site_id").isNull(), "no_site")
        .when(F.col("value").isNull(), "bad_value")
        .when(F.col("event_ts").isNull(), "bad_time")
    )
    return r.select(*READING_COLUMNS, reason.alias("reason"), F.col("payload"), F.col("topic"), F.col("key")).withColumn(
        "valid", F.col("reason").isNull()
    )


def ingest_feeds(feeds: DataFrame) -> DataFrame:
    """One typed row per feed record with ``valid`` and ``reason`` (see validated_readings)."""
    return validated_readings(feeds).select(*READING_COLUMNS, "valid", "reason")


def payload_fields(feeds: DataFrame) -> DataFrame:
    """Which fields of which JSON types the payloads of each metric hold, and since when.

    Per metric, field and type: whether the fixed schema expects it, how many
    records hold it, from how many sites, and their first and last arrival.
    Names come from the payloads; those that are no JSON object are left out.
    """
    objects = decode_fields(feeds).where("is_object")
    fields = objects.select(
        "metric", F.col("site_raw").alias("site_id"), "broker_ts", F.explode(top_level_fields(payload_text(F.col("payload"))))
    )
    key = ["metric", "col.field", "col.json_type"]
    # Counted per site first: distinct sites are then plain rows, and every step shrinks before its shuffle.
    by_site = fields.groupBy(*key, "site_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    )
    found = by_site.groupBy("metric", "field", "json_type").agg(
        F.sum("records").alias("record_count"),
        F.count("site_id").alias("site_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    field, json_type = F.col("field"), F.col("json_type")
    expected = field.isin(SITE_FIELD, TIME_FIELD) & json_type.isin("string", "null")
    for m in METRICS:
        expected = expected | ((F.col("metric") == m.name) & (field == m.value_field) & json_type.isin("number", "null"))
    return found.select(
        "metric", "field", "json_type", expected.alias("expected"), "record_count", "site_count", "first_seen", "last_seen"
    )
