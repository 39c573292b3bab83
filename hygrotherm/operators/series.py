"""Order-dependent operators over per-window rows (averages or statuses).

These inputs hold at most one row per site, metric and window, so a site's
rows grow with the time span (span / slide), not with its reading volume: a
site sending a third of all readings has exactly as many windows as any
other.  Partitioning them by site is therefore safe from skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm import config as C
from hygrotherm.functions.rules import is_critical


def alert_episodes(statuses: DataFrame, slide_s: int = C.DEFAULT_WINDOW.slide_s) -> DataFrame:
    """Maximal runs of alerting windows of a site whose starts follow in ``slide_s`` steps."""
    sev = F.array_position(F.array(*[F.lit(s) for s in C.ALERT_STATUSES]), F.col("status"))
    a = statuses.where(F.col("status").isin(*C.ALERT_STATUSES)).withColumn("sev", sev)
    w = Window.partitionBy("site_id").orderBy("window_start")
    step = F.floor(F.unix_micros(F.col("window_start")) / F.lit(slide_s * 1_000_000))
    a = a.withColumn("grp", step - F.row_number().over(w))
    ep = a.groupBy("site_id", "grp").agg(
        F.min("window_start").alias("first_window_start"),
        F.max("window_end").alias("last_window_end"),
        F.count(F.lit(1)).alias("window_count"),
        F.min("sev").alias("worst"),
        F.count_if(is_critical(F.col("status"))).alias("critical_count"),
    )
    worst = F.element_at(F.array(*[F.lit(s) for s in C.ALERT_STATUSES]), F.col("worst").cast("int"))
    return ep.select("site_id", "first_window_start", "last_window_end", "window_count",
                     worst.alias("worst_status"), "critical_count")


def status_transitions(statuses: DataFrame) -> DataFrame:
    """Each window whose status differs from the site's preceding window's status."""
    w = Window.partitionBy("site_id").orderBy("window_start")
    s = statuses.select(
        "site_id", "window_start", "status",
        F.lag("window_start").over(w).alias("previous_window_start"),
        F.lag("status").over(w).alias("previous_status"),
    )
    return s.where(F.col("previous_status").isNotNull() & (F.col("status") != F.col("previous_status"))).select(
        "site_id", "window_start", "previous_window_start", "previous_status", "status"
    )


def cusum_drift_alarm(temperature_avgs: DataFrame, target: float = 21.5, slack: float = 0.5,
                      threshold: float = 5.0) -> DataFrame:
    """Windows where the one-sided upper CUSUM of a site's temperature crosses ``threshold``.

    S_n = max(0, S_(n-1) + x_n - target - slack) equals C_n - min(0, min_(j<=n) C_j)
    with C the running sum of (x - target - slack), so two running window
    aggregates replace the sequential recursion.  Sums are exact decimals.
    """
    x = temperature_avgs.where(F.col("avg_value").isNotNull() & F.col("site_id").isNotNull())
    dec = "decimal(30,6)"
    y = F.col("avg_value").cast(dec) - F.lit(target).cast(dec) - F.lit(slack).cast(dec)
    w = Window.partitionBy("site_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    c = x.withColumn("y", y).withColumn("c", F.sum("y").over(w))
    c = c.withColumn("s", F.col("c") - F.least(F.min("c").over(w), F.lit(0).cast(dec)))
    wl = Window.partitionBy("site_id").orderBy("window_start")
    c = c.withColumn("prev_s", F.coalesce(F.lag("s").over(wl), F.lit(0).cast(dec)))
    thr = F.lit(threshold).cast(dec)
    return c.where((F.col("s") > thr) & (F.col("prev_s") <= thr)).select(
        "site_id", "window_start", "avg_value", F.col("s").cast("double").alias("cusum")
    )


def ewma_smoothing(avgs: DataFrame, alpha: float = 0.3, tolerance: float = 1e-18) -> DataFrame:
    """Exponentially weighted moving average per metric and site, in window order.

    ewma_1 = x_1 and ewma_n = alpha x_n + (1 - alpha) ewma_(n-1).  A row's
    value depends on an earlier row k steps back only through (1 - alpha)^k,
    so the last K rows suffice, with K chosen so that (1 - alpha)^K is below
    ``tolerance`` — far below double precision — and the result equals the
    full recursion.  The weighted sum over 2k rows is that over the last k
    plus the faded one k rows earlier, so log2(K) lags cover all K rows.
    """
    depth = max(2, math.ceil(math.log(tolerance) / math.log(1.0 - alpha)) + 1) if alpha < 1 else 1
    a = avgs.where(F.col("avg_value").isNotNull() & F.col("site_id").isNotNull())
    w = Window.partitionBy("metric", "site_id").orderBy("window_start")
    first = F.row_number().over(w) == 1
    a = a.withColumn("ewma", F.when(first, F.col("avg_value")).otherwise(F.col("avg_value") * alpha))
    covered = 1
    while covered < depth:
        a = a.withColumn("ewma", F.col("ewma") + F.lag("ewma", covered, 0.0).over(w) * (1.0 - alpha) ** covered)
        covered *= 2
    return a.select("metric", "site_id", "window_start", "avg_value", "ewma")


def rate_of_change_alerts(avgs: DataFrame, limits: dict | None = None,
                          slide_s: int = C.DEFAULT_WINDOW.slide_s) -> DataFrame:
    """Windows whose average moved by more than the metric's limit since the window one slide earlier.

    An equi-join on (metric, site, window_start) with the previous window
    shifted forward by one slide: keys include the window, so a busy site is
    spread over the shuffle.  Differences are exact 2-decimal arithmetic.
    """
    limits = limits or {"temperature": 3.0, "humidity": 10.0}
    cur = avgs.where(F.col("site_id").isNotNull() & F.col("avg_value").isNotNull())
    prev = cur.select(
        "metric", "site_id",
        (F.col("window_start") + F.make_dt_interval(secs=F.lit(slide_s))).alias("window_start"),
        F.col("avg_value").alias("previous_avg"),
    )
    j = cur.join(prev, ["metric", "site_id", "window_start"])
    delta = (F.col("avg_value").cast("decimal(20,2)") - F.col("previous_avg").cast("decimal(20,2)")).cast("double")
    limit = None
    for m, lim in limits.items():
        limit = F.when(F.col("metric") == m, F.lit(float(lim))) if limit is None else limit.when(F.col("metric") == m, F.lit(float(lim)))
    return j.withColumn("delta", delta).where(F.abs(F.col("delta")) > limit).select(
        "metric", "site_id", "window_start", "previous_avg", "avg_value", "delta"
    )
