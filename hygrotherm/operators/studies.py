"""What-if studies over recorded feeds: other watermark delays, other band profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.config import DEFAULT_WINDOW, METRICS, STANDARD_BANDS, Bands, WindowSpec
from hygrotherm.functions import rules
from hygrotherm.functions.numeric import SUM_PARTS, average_of_sums, exact_sums
from hygrotherm.operators.conditions import MAX_BROADCAST_PROFILES, band_table

DELAYS_S = (0, 5, 10, 20, 60, 300, 900)
LIMITS = ("critical_low", "ideal_low", "ideal_high", "critical_high")


def watermark_delay_study(
    readings: DataFrame, delays_s: Sequence[int] = DELAYS_S, spec: WindowSpec = DEFAULT_WINDOW, bands: Bands = STANDARD_BANDS
) -> DataFrame:
    """How many windows a monitor with each watermark delay would miss or report with another status.

    A reading counts in a window if it arrived no later than the window's end
    plus the delay; the truth takes every reading.  One row per delay:
    window_count, missed_windows (no reading counts), changed_windows (another
    status than the truth's) and lost_readings (counting in none of their windows).
    Readings are summed once, per window and number of delays they exceed;
    running totals over these few parts give a window's status under every delay.
    """
    window = F.window("event_ts", spec.size, spec.slide)
    late = F.unix_micros("broker_ts") - F.unix_micros(F.col("w.end"))
    exceeded = F.lit(0)
    for delay in delays_s:
        exceeded = exceeded + F.when(F.col("late") <= delay * 1_000_000, 0).otherwise(1)
    # The last window that holds a reading is the one it can be latest for.
    is_last = F.unix_micros("event_ts") - F.unix_micros(F.col("w.start")) < spec.slide_s * 1_000_000
    rows = readings.where("event_ts is not null").withColumn("w", window).withColumns({"late": late, "is_last": is_last})
    rows = rows.withColumn("exceeded", exceeded)
    sums = []
    for m in METRICS:
        of_metric = exact_sums(F.when(F.col("metric") == m.name, F.col("value")))
        sums += [part.alias(f"{m.name}_{name}") for name, part in zip(SUM_PARTS, of_metric)]
    parts = rows.groupBy("site_id", "w", "exceeded").agg(*sums, F.count_if("is_last").alias("last_readings"))

    by_delay = Window.partitionBy("site_id", "w").orderBy("exceeded")
    so_far = by_delay.rowsBetween(Window.unboundedPreceding, 0)
    # A part ends the readings that count from its own delay up to that of the next part.
    parts = parts.select(
        "site_id", "w", "exceeded", "last_readings",
        F.lead("exceeded", 1, len(delays_s)).over(by_delay).alias("until"),
        F.lag("exceeded").over(by_delay).isNull().alias("is_first"),
        *[F.sum(f"{m.name}_{name}").over(so_far).alias(f"{m.name}_{name}") for m in METRICS for name in SUM_PARTS],
    )
    # Averages are columns of their own: the rules refer to them many times, and would repeat the division each time.
    parts = parts.withColumns({
        f"{m.name}_avg": average_of_sums(*[F.col(f"{m.name}_{name}") for name in SUM_PARTS]) for m in METRICS
    })
    parts = parts.withColumn("status", rules.status(*[F.col(f"{m.name}_avg") for m in METRICS], bands))
    # The totals up to a window's last part are those of all its readings.
    to_end = by_delay.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    parts = parts.withColumn("true_status", F.last("status").over(to_end))
    parts = parts.groupBy("exceeded", "until", "is_first", (F.col("status") != F.col("true_status")).alias("is_changed")).agg(
        F.count("*").alias("windows"), F.sum("last_readings").alias("last_readings")
    )

    def sum_where(condition, column: str):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    totals = [sum_where(F.col("is_first"), "windows").alias("windows")]
    for i, delay in enumerate(delays_s):
        # Readings in time for this delay exceed the shorter ones only.
        shorter = sum(d < delay for d in delays_s)
        too_late = F.col("exceeded") > shorter
        totals += [
            sum_where(F.col("is_first") & too_late, "windows").alias(f"missed_{i}"),
            sum_where(F.col("is_changed") & ~too_late & (F.col("until") > shorter), "windows").alias(f"changed_{i}"),
            sum_where(too_late, "last_readings").alias(f"lost_{i}"),
        ]
    rows = [
        F.struct(
            F.lit(delay).cast("int").alias("delay_s"),
            F.col("windows").alias("window_count"),
            F.col(f"missed_{i}").alias("missed_windows"),
            F.col(f"changed_{i}").alias("changed_windows"),
            F.col(f"lost_{i}").alias("lost_readings"),
        )
        for i, delay in enumerate(delays_s)
    ]
    return parts.agg(*totals).select(F.inline(F.array(*rows)))


def condition_cells(aligned: DataFrame, limits: dict[str, list[float]]) -> DataFrame:
    """``aligned`` windows counted per site and cell between the metrics' ``limits``.

    All windows of a cell compare alike with every limit, so their smallest averages
    (``temperature``, ``humidity``) stand for all ``windows`` of it.
    """

    def cell(value: str, edges: list[float]):
        place = F.lit(0)
        for edge in edges:
            place = place + (F.col(value) > edge).cast("int") + (F.col(value) >= edge).cast("int")
        return place

    cells = {m.name: cell(f"{m.name}_avg", limits[m.name]).alias(f"{m.name}_cell") for m in METRICS}
    return aligned.groupBy("site_id", *cells.values()).agg(
        F.count("*").alias("windows"), *[F.min(f"{m.name}_avg").alias(m.name) for m in METRICS]
    )


def band_profile_backtest(aligned: DataFrame, sites: DataFrame, band_profiles: DataFrame) -> DataFrame:
    """Alert counts of every registered site under each band profile, and how they differ from its own profile's.

    One row per site and profile with limits for both metrics; sites without
    windows have counts of 0.  ``changed_windows`` and ``alert_change`` are null where
    the site's own profile lacks limits.  Windows are counted in cells between
    all profiles' limits first, and every profile then judges the cells: their
    number depends on the profiles, not on the length of the feed.
    """
    table = band_table(band_profiles)
    complete = table.where(" and ".join(f"{m}_{c} is not null" for m in "th" for c in LIMITS))
    profiles = [r.asDict() for r in complete.limit(MAX_BROADCAST_PROFILES + 1).collect()]
    if len(profiles) > MAX_BROADCAST_PROFILES:
        raise ValueError(f"more than {MAX_BROADCAST_PROFILES} band profiles")
    limits = {m.name: sorted({p[f"{m.name[0]}_{c}"] for p in profiles for c in LIMITS}) for m in METRICS}
    registry = sites.select("site_id", F.coalesce("band_profile", F.lit("standard")).alias("current_profile"))
    tried = aligned.sparkSession.createDataFrame(profiles, complete.schema)
    own = tried.select(F.col("profile").alias("own"), *[F.col(f"{m}_{c}").alias(f"own_{m}_{c}") for m in "th" for c in LIMITS])
    registry = registry.join(own, F.col("current_profile") == F.col("own"), "left")

    def status(prefix: str = ""):
        bands = [{c: F.col(f"{prefix}{m}_{c}") for c in LIMITS} for m in "th"]
        return rules.status(F.col("temperature"), F.col("humidity"), tb=bands[0], hb=bands[1])

    cells = registry.join(condition_cells(aligned, limits), "site_id", "left")
    judged = cells.crossJoin(F.broadcast(tried)).withColumns({
        "status": F.when(F.col("windows").isNotNull(), status()),
        "own_status": F.when(F.col("own").isNotNull() & F.col("windows").isNotNull(), status("own_")),
    })

    def windows_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("windows"))), F.lit(0))

    alerts, own_alerts = (windows_where(rules.is_alert(F.col(c))) for c in ("status", "own_status"))
    known = F.first("own").isNotNull()
    return judged.groupBy("site_id", "profile").agg(
        F.first("current_profile").alias("current_profile"),
        windows_where(F.lit(True)).alias("window_count"),
        windows_where(rules.is_critical(F.col("status"))).alias("critical_windows"),
        windows_where(F.col("status").startswith("WARNING_")).alias("warning_windows"),
        windows_where(F.col("status") == "OPTIMAL").alias("optimal_windows"),
        F.when(known, windows_where(F.col("status") != F.col("own_status"))).alias("changed_windows"),
        F.when(known, alerts - own_alerts).alias("alert_change"),
    )
