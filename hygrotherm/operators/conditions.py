"""Site-window condition flags and the eleven-status classification.

All are projections over aligned windows (no shuffle).  Bands default to the
standard profile; ``site_band_status`` looks up each site's own profile with a
broadcast join against the per-profile limits table once its row count is
known to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hygrotherm.config import DOCUMENTED_ALERT_LIMITS, STANDARD_BANDS, Bands
from hygrotherm.functions import rules

ALIGNED_COLUMNS = ["site_id", "window_start", "window_end", "temperature_avg", "humidity_avg"]


def _t():
    return F.col("temperature_avg")


def _h():
    return F.col("humidity_avg")


def classify_status(aligned: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    """Aligned windows plus ``status``, the first matching rule of eleven."""
    return aligned.select(*ALIGNED_COLUMNS, rules.status(_t(), _h(), bands).alias("status"))


def missing_metrics(aligned: DataFrame) -> DataFrame:
    return aligned.select("site_id", "window_start", rules.missing_status(_t(), _h()).alias("missing_status"))


def critical_conditions(aligned: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    return aligned.select("site_id", "window_start", rules.critical_status(_t(), _h(), bands).alias("critical_status"))


def metric_warnings(aligned: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    return aligned.select("site_id", "window_start", rules.warning_status(_t(), _h(), bands).alias("warning_status"))


def ideal_conditions(aligned: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    return aligned.select("site_id", "window_start", rules.is_ideal(_t(), _h(), bands).alias("is_ideal"))


def impute_midpoint(aligned: DataFrame, bands: Bands = STANDARD_BANDS) -> DataFrame:
    """Copies of both averages with NULL filled by the middle of the ideal band.

    The filled values are for display and downstream models; statuses are
    always computed from the unfilled averages.
    """
    return aligned.select(
        *ALIGNED_COLUMNS,
        F.coalesce(_t(), F.lit(bands.temperature.midpoint)).alias("temperature_filled"),
        F.coalesce(_h(), F.lit(bands.humidity.midpoint)).alias("humidity_filled"),
    )


def threshold_alerts(readings: DataFrame, limits: dict | None = None) -> DataFrame:
    """Individual readings strictly above their metric's alert limit.

    Defaults are the documented per-reading limits (80 °C, 70 %), which are
    not the window bands.
    """
    limits = limits or DOCUMENTED_ALERT_LIMITS
    limit = None
    for metric, lim in limits.items():
        limit = F.when(F.col("metric") == metric, F.lit(float(lim))) if limit is None else limit.when(
            F.col("metric") == metric, F.lit(float(lim))
        )
    return (
        readings.withColumn("limit_value", limit)
        .where(F.col("value") > F.col("limit_value"))
        .select("metric", "kafka_partition", "kafka_offset", "site_id", "value", "event_ts", "limit_value")
    )


_LIMITS = ("critical_low", "ideal_low", "ideal_high", "critical_high")


def band_table(band_profiles: DataFrame) -> DataFrame:
    """One row per profile with both metrics' limits as columns (t_*, h_*)."""
    return band_profiles.groupBy("profile").agg(
        *[
            F.max(F.when(F.col("metric") == m, F.col(c))).alias(f"{m[0]}_{c}")
            for m in ("temperature", "humidity")
            for c in _LIMITS
        ]
    )


# Largest number of band profiles whose limits table is broadcast (one row per
# profile, nine short columns: well under a megabyte).
MAX_BROADCAST_PROFILES = 10_000


def profile_limits(band_profiles: DataFrame) -> DataFrame:
    """The per-profile limits table, broadcast only when its counted size is within the bound.

    Almost every window maps to a few profiles, so a shuffle join on the
    profile would send most of the windows to one task; broadcasting the
    counted table avoids that.  Past the bound the join is left to the
    planner, whose adaptive skew handling splits the hot profile.
    """
    table = band_table(band_profiles)
    if table.count() <= MAX_BROADCAST_PROFILES:
        return F.broadcast(table)
    return table


def site_band_status(aligned: DataFrame, sites: DataFrame, band_profiles: DataFrame) -> DataFrame:
    """Classify each site-window with the limits of the site's own band profile.

    The profile is the registry's band_profile for the exact site_id; it is
    'standard' when that is NULL or the site is not registered (NULL site
    included).  The registry join is left to the planner, which broadcasts it
    only while its measured size is under the broadcast threshold and
    otherwise shuffles; the per-profile limits go through
    :func:`profile_limits`.
    """
    registry = sites.select("site_id", F.col("band_profile"))
    with_profile = aligned.join(registry, aligned["site_id"].eqNullSafe(registry["site_id"]) & registry["site_id"].isNotNull(), "left").select(
        *[aligned[c] for c in ALIGNED_COLUMNS],
        F.coalesce(registry["band_profile"], F.lit("standard")).alias("profile"),
    )
    joined = with_profile.join(profile_limits(band_profiles), "profile", "left")
    tb = {c: F.col(f"t_{c}") for c in _LIMITS}
    hb = {c: F.col(f"h_{c}") for c in _LIMITS}
    return joined.select(
        *ALIGNED_COLUMNS,
        "profile",
        rules.status(_t(), _h(), tb=tb, hb=hb).alias("status"),
    )
