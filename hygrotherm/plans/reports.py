"""Reports over the status table: display, daily counts, rankings, current state, regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm import config as C
from hygrotherm.functions.rules import is_alert, is_critical
from hygrotherm.functions.timeparse import floor_time, utc_date

REPORT_COLUMNS = ["site_id", "window_start", "window_end", "temperature_c", "humidity_pct", "status"]


def status_report(statuses: DataFrame, limit: int | None = None, labels: dict | None = None) -> DataFrame:
    """Display projection: averages rounded again to 1 decimal, sorted by site then window.

    Every row is returned unless ``limit`` is given.  ``labels`` (for example
    :data:`hygrotherm.config.INDONESIAN_LABELS`) adds a ``label`` column;
    status codes stay in ``status``.
    """
    cols = [
        "site_id", "window_start", "window_end",
        F.round(F.col("temperature_avg"), 1).alias("temperature_c"),
        F.round(F.col("humidity_avg"), 1).alias("humidity_pct"),
        "status",
    ]
    if labels:
        mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
        cols.append(mapping[F.col("status")].alias("label"))
    out = statuses.select(*cols).orderBy(F.col("site_id").asc_nulls_first(), F.col("window_start"))
    return out.limit(limit) if limit is not None else out


def status_counts_daily(statuses: DataFrame) -> DataFrame:
    """Windows per site, UTC day and status, with the status's share of the site's day."""
    c = statuses.groupBy("site_id", utc_date(F.col("window_start")).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("window_count")
    )
    w = Window.partitionBy("site_id", "day")
    return c.withColumn("share", F.col("window_count") / F.sum("window_count").over(w))


def worst_sites_top_k(statuses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the most critical windows (then most warnings, then site id)."""
    per_site = statuses.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(
        F.count_if(F.col("status").isin(*C.CRITICAL_STATUSES)).alias("critical_windows"),
        F.count_if(F.col("status").startswith("WARNING_")).alias("warning_windows"),
        F.count(F.lit(1)).alias("total_windows"),
    )
    order = [F.col("critical_windows").desc(), F.col("warning_windows").desc(), F.col("site_id").asc()]
    top = per_site.where(F.col("critical_windows") > 0).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "site_id", "critical_windows", "warning_windows", "total_windows"
    )


def current_site_status(statuses: DataFrame) -> DataFrame:
    """One row per site: its latest window and status, plus the start of its last alerting window."""
    latest = F.max(F.struct("window_start", "window_end", "temperature_avg", "humidity_avg", "status")).alias("l")
    agg = statuses.groupBy("site_id").agg(
        latest, F.max(F.when(is_alert(F.col("status")), F.col("window_start"))).alias("last_alert_window_start")
    )
    return agg.select(
        "site_id", "l.window_start", "l.window_end", "l.temperature_avg", "l.humidity_avg", "l.status",
        "last_alert_window_start",
    )


def _with_registry(statuses: DataFrame, sites: DataFrame, cols: list[str]) -> DataFrame:
    """Statuses of registered sites with registry columns; the planner sizes the join."""
    return statuses.join(sites.select("site_id", *cols), "site_id")


def region_hourly_summary(statuses: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly condition summary per region (registry value trimmed and upper-cased)."""
    j = _with_registry(statuses, sites, ["region"]).withColumn("region", F.upper(F.trim(F.col("region"))))
    return j.groupBy("region", floor_time(F.col("window_start"), 3600).alias("hour_start")).agg(
        F.count_distinct("site_id").alias("site_count"),
        F.count(F.lit(1)).alias("window_count"),
        F.count_if(is_alert(F.col("status"))).alias("alert_windows"),
        F.count_if(F.col("status").isin(*C.MISSING_STATUSES)).alias("missing_windows"),
        F.avg("temperature_avg").alias("avg_temperature"),
        F.avg("humidity_avg").alias("avg_humidity"),
    )


def goods_class_exposure(statuses: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily total, critical and warning windows and reporting sites per goods class."""
    j = _with_registry(statuses, sites, ["goods_class"])
    return j.groupBy("goods_class", utc_date(F.col("window_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("total_windows"),
        F.count_if(is_critical(F.col("status"))).alias("critical_windows"),
        F.count_if(F.col("status").startswith("WARNING_")).alias("warning_windows"),
        F.count_distinct("site_id").alias("site_count"),
    )


def spoilage_by_exposure(conditions: DataFrame) -> DataFrame:
    """Spoilage rate of decided inspections by their site's alert exposure in the prior hour."""
    exposure = (
        F.when(F.col("critical_windows") > 0, "critical")
        .when(F.col("alert_windows") > 0, "warning")
        .when(F.col("window_count") > 0, "clear")
        .otherwise("unmonitored")
    )
    c = conditions.where(F.col("spoiled").isNotNull()).withColumn("exposure", exposure)
    agg = c.groupBy("exposure").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("spoiled")).alias("spoiled_checks")
    )
    return agg.withColumn("spoiled_rate", F.col("spoiled_checks") / F.col("checks"))
