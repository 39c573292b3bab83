"""Sliding event-time windows, per-metric window averages and metric alignment.

Windows are epoch-aligned and half-open: ``[start, start + size)`` with
``start`` a multiple of the slide.  ``F.window`` expands each reading into its
``size / slide`` windows; the following aggregate is planned as a partial
(map-side) hash aggregate, one shuffle on (site, window), and a final
aggregate.  Keys include the window, so a hot site spreads over many shuffle
partitions instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hygrotherm.config import DEFAULT_WINDOW, METRICS, WindowSpec
from hygrotherm.functions.numeric import exact_average, finite


def _window(spec: WindowSpec) -> Column:
    return F.window(F.col("event_ts"), spec.size, spec.slide)


def sliding_windows(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Each reading once per window containing its event time; NULL times give no row."""
    return (
        readings.where(F.col("event_ts").isNotNull())
        .withColumn("w", _window(spec))
        .select(
            "metric", "kafka_partition", "kafka_offset", "site_id", "value", "event_ts",
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        )
    )


def window_average(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """Exact 2-decimal mean per metric, site and window (NULL site is one group).

    A window whose values are all NULL still yields a row, with a NULL average.
    """
    agg = readings.groupBy("metric", "site_id", _window(spec).alias("w")).agg(
        exact_average(F.col("value")).alias("avg_value")
    )
    return agg.select(
        "metric", "site_id",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_value",
    )


def align_metrics(readings: DataFrame, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """One row per site and window with both metrics' 2-decimal averages.

    Both metrics are aggregated in a single pass (one conditional sum and count
    per metric) instead of aggregating each metric and joining the results,
    which needs one shuffle and one stateful operator instead of three.
    """
    agg = readings.groupBy(_window(spec).alias("w"), "site_id").agg(
        *[exact_average(F.when(F.col("metric") == m.name, F.col("value"))).alias(f"{m.name}_avg") for m in METRICS]
    )
    return agg.select(
        "site_id",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "temperature_avg", "humidity_avg",
    )


def join_windows(temperature_avgs: DataFrame, humidity_avgs: DataFrame) -> DataFrame:
    """Full outer join of two metrics' window averages on site and whole window.

    NULL site ids match each other.  Each side holds a site and window once,
    so every window of either side appears in exactly one output row.
    """
    t = temperature_avgs.select(
        F.col("site_id").alias("t_site_id"), F.col("window_start").alias("t_window_start"),
        F.col("window_end").alias("t_window_end"), F.col("avg_value").alias("temperature_avg"),
    )
    h = humidity_avgs.select(
        F.col("site_id").alias("h_site_id"), F.col("window_start").alias("h_window_start"),
        F.col("window_end").alias("h_window_end"), F.col("avg_value").alias("humidity_avg"),
    )
    cond = (
        t["t_site_id"].eqNullSafe(h["h_site_id"])
        & (t["t_window_start"] == h["h_window_start"])
        & (t["t_window_end"] == h["h_window_end"])
    )
    return t.join(h, cond, "full_outer").select(
        "t_site_id", "t_window_start", "t_window_end", "temperature_avg",
        "h_site_id", "h_window_start", "h_window_end", "humidity_avg",
    )


def metric_averages(readings: DataFrame, metric: str, spec: WindowSpec = DEFAULT_WINDOW) -> DataFrame:
    """window_average restricted to one metric (the filter is pushed below the aggregate)."""
    return window_average(readings.where(F.col("metric") == metric), spec)


def tumbling_average(readings: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Exact 2-decimal mean and value count per metric, site and tumbling window."""
    agg = readings.groupBy("metric", "site_id", F.window(F.col("event_ts"), duration).alias("w")).agg(
        exact_average(F.col("value")).alias("avg_value"), F.count(finite(F.col("value"))).alias("value_count")
    )
    return agg.select(
        "metric", "site_id",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "avg_value", "value_count",
    )
