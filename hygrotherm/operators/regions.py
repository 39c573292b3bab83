"""Condition reports above single sites: incidents of a region, and alert totals at every level.

Both count windows per site and minute or hour first.  What follows works on
those counts, whose number depends on sites and time, not on readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.functions.rules import is_alert, is_critical
from hygrotherm.functions.timeparse import floor_time, utc_date
from hygrotherm.session import materialize


def region_code(region: Column) -> Column:
    """A registry's region in one spelling: trimmed and upper-cased."""
    return F.upper(F.trim(region))


def regional_incidents(
    statuses: DataFrame, sites: DataFrame, least_sites: int = 2, least_share: tuple[int, int] = (1, 3)
) -> DataFrame:
    """Runs of minutes in which several sites of a region alert at once.

    A site is alerting in a minute when at least half of its windows there
    have a critical or warning status.  A minute is troubled when at least
    ``least_sites`` sites, and at least the share ``least_share`` (a fraction) of
    those that report, are alerting.  One row per run of troubled minutes:
    region, its start and end, the distinct sites alerting in it and the most
    in one minute.  Unregistered sites are left out.
    """
    minutes = statuses.groupBy("site_id", floor_time(F.col("window_start"), 60).alias("minute")).agg(
        (2 * F.count_if(is_alert(F.col("status"))) >= F.count("*")).alias("alerting")
    )
    registry = sites.select("site_id", region_code(F.col("region")).alias("region"))
    minutes = materialize(minutes.join(registry, "site_id"))
    alerting = F.count_if("alerting")
    part, whole = least_share
    troubled = (
        minutes.groupBy("region", "minute")
        .agg(alerting.alias("alerting_sites"), F.count("*").alias("reporting_sites"))
        .where((F.col("alerting_sites") >= least_sites) & (F.col("alerting_sites") * whole >= F.col("reporting_sites") * part))
    )
    # Minutes that follow each other directly keep the same distance from their rank.
    in_order = Window.partitionBy("region").orderBy("minute")
    run = F.floor(F.unix_seconds("minute") / 60) - F.row_number().over(in_order)
    troubled = troubled.withColumn("run", run).drop("reporting_sites")
    members = minutes.where("alerting").join(troubled, ["region", "minute"])
    return (
        members.groupBy("region", "run")
        .agg(
            F.min("minute").alias("incident_start"),
            (F.max("minute") + F.expr("interval 1 minute")).alias("incident_end"),
            F.count_distinct("site_id").alias("affected_sites"),
            F.max("alerting_sites").alias("peak_sites"),
        )
        .drop("run")
    )


LEVELS = (("region", "goods_class", "site_id"), ("region", "goods_class"), ("region",), ("goods_class",), ())


def alert_totals(statuses: DataFrame, sites: DataFrame) -> DataFrame:
    """Windows and alerts by hour and by day, for sites, regions, goods classes and the whole company.

    Columns that a level does not distinguish are null: ``hour_start`` in daily
    totals, ``site_id`` above single sites, and so on.  ``site_count`` and
    ``alerting_sites`` count distinct sites.  Unregistered sites are left out.
    """
    hourly = statuses.groupBy("site_id", floor_time(F.col("window_start"), 3600).alias("hour_start")).agg(
        F.count("*").alias("window_count"),
        F.count_if(is_critical(F.col("status"))).alias("critical_windows"),
        F.count_if(F.col("status").startswith("WARNING_")).alias("warning_windows"),
    )
    registry = sites.select("site_id", region_code(F.col("region")).alias("region"), "goods_class")
    hourly = materialize(hourly.join(registry, "site_id").withColumn("day", utc_date(F.col("hour_start"))))
    counts = ["window_count", "critical_windows", "warning_windows"]
    place = ["day", "region", "goods_class", "site_id"]
    daily = hourly.groupBy(*place).agg(*[F.sum(c).alias(c) for c in counts])
    daily = daily.withColumn("hour_start", F.lit(None).cast("timestamp"))

    def at_every_level(table: DataFrame) -> DataFrame:
        """``table`` has each site once per period, so sites can be counted as rows."""
        keys = ["day", "hour_start", "region", "goods_class", "site_id"]
        sets = [["day", "hour_start", *level] for level in LEVELS]
        return table.groupingSets([[F.col(c) for c in s] for s in sets], *keys).agg(
            *[F.sum(c).alias(c) for c in counts],
            F.count("*").alias("site_count"),
            F.count_if(F.col("critical_windows") + F.col("warning_windows") > 0).alias("alerting_sites"),
        )

    return at_every_level(hourly).unionByName(at_every_level(daily))
