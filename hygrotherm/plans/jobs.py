"""Ready-to-run jobs over a folder of monitoring tables.

Every function takes a SparkSession and the folder holding the tables
(``temperature_feed``, ``humidity_feed``, ``sites``, ``band_profiles``,
``goods_checks`` as Parquet) and returns a DataFrame.  They wire the
operators together with their default parameters; call the operators
directly to change parameters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hygrotherm.config import DEFAULT_WINDOW, HUMIDITY, TEMPERATURE
from hygrotherm.functions.timeparse import utc_date
from hygrotherm.operators import (
    climate,
    conditions,
    curation,
    joins,
    quality,
    readings as rd,
    regions,
    sequences,
    series,
    stats,
    studies,
    summaries,
    windows,
)
from hygrotherm.plans import backfill, models, reports
from hygrotherm.session import deal_out, materialize, scratch_path
from hygrotherm.sources import messages, status_table
from hygrotherm.sources.tables import (
    read_band_profiles,
    read_feeds,
    read_feeds_with_places,
    read_goods_checks,
    read_sites,
    read_table,
    table_path,
)
from hygrotherm.streaming import silence

log = logging.getLogger(__name__)


def _readings(spark: SparkSession, base: str) -> DataFrame:
    return backfill.readings_from_tables(spark, base)


def _aligned(spark: SparkSession, base: str) -> DataFrame:
    return windows.align_metrics(_readings(spark, base))


def _statuses(spark: SparkSession, base: str) -> DataFrame:
    return backfill.status_backfill(spark, base)


# Jobs whose plans read their input in several branches (a sequence pass and
# its boundary summaries, a statistic and the rows it is applied to) take it
# from these: the input is computed once and written to the checkpoint
# folder, so JSON payloads are decoded, or windows aggregated, only once.

def _readings_once(spark: SparkSession, base: str) -> DataFrame:
    return materialize(_readings(spark, base))


def _statuses_once(spark: SparkSession, base: str) -> DataFrame:
    return materialize(_statuses(spark, base))


def _window_averages_once(spark: SparkSession, base: str) -> DataFrame:
    return materialize(windows.window_average(_readings(spark, base)))


# Decoding and validation -------------------------------------------------

def decode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Raw payloads parsed with the fixed per-metric schema: site text, value, time text per record."""
    return rd.decode_readings(read_feeds(spark, base))


def normalize_readings(spark: SparkSession, base: str) -> DataFrame:
    """Typed readings (site, finite value, UTC event time) of every feed record, repeats included."""
    return _readings(spark, base)


def payload_fields(spark: SparkSession, base: str) -> DataFrame:
    """Inventory of the fields and types that devices send, with first and last sighting."""
    return rd.payload_fields(read_feeds(spark, base))


def ingest_feeds(spark: SparkSession, base: str) -> DataFrame:
    """Every record as a typed reading with a validity flag and its first failure reason."""
    return rd.ingest_feeds(read_feeds(spark, base))


def ingest_feeds_to_tables(
    spark: SparkSession, base: str, readings_folder: str | None = None, quarantine_folder: str | None = None
) -> DataFrame:
    """Write valid readings (partitioned by metric and UTC event date) and quarantined records with their payload.

    Both tables are replaced, so a rerun leaves the same rows.  Returns every
    record as :func:`ingest_feeds` does.  Without folders the tables go to new
    ones in the shared checkpoint folder.
    """
    checked = rd.validated_readings(read_feeds(spark, base))
    # Payloads are decoded once; only those of quarantined records are kept.
    v = materialize(checked.withColumn("payload", F.when(~F.col("valid"), F.col("payload"))))
    (
        v.where("valid").select(*rd.READING_COLUMNS).withColumn("event_date", utc_date(F.col("event_ts")))
        .write.mode("overwrite").partitionBy("metric", "event_date")
        .parquet(readings_folder or scratch_path(spark, "readings"))
    )
    (
        v.where(~F.col("valid"))
        .select("metric", "topic", "kafka_partition", "kafka_offset", "broker_ts", "key",
                F.col("payload").alias("value"), "reason")
        .write.mode("overwrite").partitionBy("metric").parquet(quarantine_folder or scratch_path(spark, "quarantine"))
    )
    return v.select(*rd.READING_COLUMNS, "valid", "reason")


def payload_validation(spark: SparkSession, base: str) -> DataFrame:
    """Record counts per metric and validation failure reason, for feed-quality monitoring."""
    return quality.payload_validation(ingest_feeds(spark, base))


# Windows and statuses ----------------------------------------------------

def sliding_windows(spark: SparkSession, base: str) -> DataFrame:
    """Each reading once per 15 s window (sliding by 5 s) that contains its event time."""
    return windows.sliding_windows(_readings(spark, base))


def window_average(spark: SparkSession, base: str) -> DataFrame:
    """Exact 2-decimal average per metric, site and sliding window."""
    return windows.window_average(_readings(spark, base))


def join_windows(spark: SparkSession, base: str) -> DataFrame:
    """Temperature and humidity window averages full-outer-joined on site and window."""
    r = _readings(spark, base)
    return windows.join_windows(windows.metric_averages(r, TEMPERATURE.name), windows.metric_averages(r, HUMIDITY.name))


def align_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Both metrics' window averages side by side, one row per site and window."""
    return _aligned(spark, base)


def impute_midpoint(spark: SparkSession, base: str) -> DataFrame:
    """Aligned windows plus copies of the averages with gaps filled by the ideal-band midpoint."""
    return conditions.impute_midpoint(_aligned(spark, base))


def classify_status(spark: SparkSession, base: str) -> DataFrame:
    """Aligned windows with their single status from the ordered rule list."""
    return conditions.classify_status(_aligned(spark, base))


def missing_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Site-windows flagged for a missing temperature or humidity average, or both."""
    return conditions.missing_metrics(_aligned(spark, base))


def critical_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Site-windows where both metrics pass their critical limits in the same direction."""
    return conditions.critical_conditions(_aligned(spark, base))


def metric_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Site-windows where one metric passes a critical limit (temperature checked first)."""
    return conditions.metric_warnings(_aligned(spark, base))


def ideal_conditions(spark: SparkSession, base: str) -> DataFrame:
    """Site-windows where both averages lie inside their inclusive ideal bands."""
    return conditions.ideal_conditions(_aligned(spark, base))


def site_band_status(spark: SparkSession, base: str) -> DataFrame:
    """Site-window statuses under each site's own band profile."""
    return conditions.site_band_status(_aligned(spark, base), read_sites(spark, base), read_band_profiles(spark, base))


def threshold_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Individual readings above the documented per-reading alert limits (80 °C, 70 %)."""
    return conditions.threshold_alerts(_readings(spark, base))


def status_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every site-window status computed from the whole feed tables."""
    return _statuses(spark, base)


def status_backfill_to_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Compute all statuses and write them as a day-partitioned status table; returns the table."""
    folder = folder or scratch_path(spark, "status_backfill")
    backfill.write_status_table(_statuses(spark, base), folder)
    return spark.read.parquet(folder).select(*backfill.STATUS_COLUMNS)


def status_report(spark: SparkSession, base: str) -> DataFrame:
    """Statuses for display: averages rounded to 1 decimal, sorted by site and window."""
    return reports.status_report(_statuses(spark, base))


def status_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """Windows per site, UTC day and status, with each status's share of the day."""
    return reports.status_counts_daily(_statuses(spark, base))


def worst_sites_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The ten sites with the most critical windows, for an escalation list."""
    return reports.worst_sites_top_k(_statuses(spark, base))


def current_site_status(spark: SparkSession, base: str) -> DataFrame:
    """Each site's latest window status and the start of its last alerting window."""
    return reports.current_site_status(_statuses(spark, base))


def alert_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Consecutive alerting windows of a site merged into episodes with their worst status."""
    return series.alert_episodes(_statuses(spark, base))


def status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Each change of status between a site's consecutive windows."""
    return series.status_transitions(_statuses(spark, base))


def region_hourly_summary(spark: SparkSession, base: str) -> DataFrame:
    """Hourly condition summary per region of registered sites."""
    return reports.region_hourly_summary(_statuses(spark, base), read_sites(spark, base))


def goods_class_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Daily critical and warning windows per goods class."""
    return reports.goods_class_exposure(_statuses(spark, base), read_sites(spark, base))


def check_conditions_before(spark: SparkSession, base: str) -> DataFrame:
    """For each goods inspection, its site's window statuses in the hour before it."""
    return joins.check_conditions_before(read_goods_checks(spark, base), _statuses_once(spark, base))


def spoilage_by_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Spoilage rate of decided inspections by prior-hour alert exposure."""
    return reports.spoilage_by_exposure(check_conditions_before(spark, base))


def status_table_merge(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Incremental maintenance of the status table, in two spans of arrival time.

    The feed records are split at the middle of their arrival-time range.
    The first span's statuses are merged into the table; then the windows
    the second span's readings touch are recomputed from every reading in
    their time range and merged.  The table then equals the full backfill.
    """
    table = table or scratch_path(spark, "status_table")
    r = _readings_once(spark, base)
    mid = r.agg(F.timestamp_micros(((F.unix_micros(F.min("broker_ts")) + F.unix_micros(F.max("broker_ts"))) / 2).cast("long")).alias("m"))
    first_span = r.join(mid, r["broker_ts"] <= mid["m"], "left_semi")
    second_span = r.join(mid, r["broker_ts"] > mid["m"], "left_semi")
    status_table.merge_statuses(spark, table, materialize(backfill.site_window_status(first_span)))
    touched = materialize(windows.sliding_windows(second_span).select("site_id", "window_start").distinct())
    # Only readings inside the touched windows' time range can change them:
    # the range (one row) becomes a plain filter that storage can prune by.
    lo, hi = touched.agg(F.min("window_start"), F.max("window_start")).first()
    if lo is None:
        return status_table.read_status_table(spark, table)
    size = F.make_dt_interval(secs=F.lit(float(DEFAULT_WINDOW.size_s)))
    nearby = r.where((F.col("event_ts") >= F.lit(lo)) & (F.col("event_ts") < F.lit(hi) + size))
    refreshed = backfill.site_window_status(nearby)
    cond = refreshed["site_id"].eqNullSafe(touched["site_id"]) & (refreshed["window_start"] == touched["window_start"])
    return status_table.merge_statuses(spark, table, materialize(refreshed.join(touched, cond, "left_semi")))


# Sources and sinks -------------------------------------------------------

def read_topic(spark: SparkSession, base: str) -> DataFrame:
    """Both topics from the earliest record to the end, read from the feed tables as the replay source."""
    folders = {m: table_path(base, f"{m}_feed") for m in ("temperature", "humidity")}
    return messages.read_topic(spark, folders=folders, stream=False, starting_offsets="earliest")


def encode_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings encoded as the JSON payloads the monitor consumes."""
    return messages.encode_readings(_readings(spark, base))


def publish_readings(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Publish every reading to a replay folder and return the published messages."""
    folder = folder or scratch_path(spark, "publish_readings")
    messages.publish_readings(_readings(spark, base), folder=folder)
    return spark.read.parquet(folder)


def archive_raw_feed(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Raw feed records copied once each into an archive partitioned by topic, arrival date and hour."""
    return messages.archive_raw_feed(read_feeds(spark, base).drop("metric"), folder or scratch_path(spark, "archive"))


def partition_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: records, offset range and holes, arrival span, repeated rows."""
    return quality.partition_lag_report(read_feeds(spark, base))


def duplicate_message_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: rows exported twice and payloads re-sent under new offsets."""
    return quality.duplicate_message_audit(read_feeds(spark, base))


def feed_volume_by_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records, invalid records and reporting sites per metric and arrival minute."""
    return quality.feed_volume_by_minute(ingest_feeds(spark, base))


# Reading-level analyses --------------------------------------------------

def dedup_readings(spark: SparkSession, base: str) -> DataFrame:
    """Each physical reading once, with its earliest delivered copy and number of copies."""
    return quality.dedup_readings(_readings(spark, base))


def arrival_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    """Arrival delay per metric and site: counts, late and early readings, max, p50 and p99."""
    return quality.arrival_lag_profile(_readings(spark, base))


def late_reading_audit(spark: SparkSession, base: str) -> DataFrame:
    """Readings arriving more than 20 s behind their source's event-time front."""
    return sequences.late_reading_audit(_readings_once(spark, base))


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Readings a watermarked monitor would drop as wholly late, kept as a side table."""
    return sequences.late_rows_side_output(_readings_once(spark, base))


def reading_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Silences over 60 s between consecutive readings of a site and metric."""
    return sequences.reading_gaps(_readings_once(spark, base))


def session_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Reporting sessions per site separated by silences over 30 s."""
    return sequences.session_bursts(_readings(spark, base))


def stuck_sensor_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of ten or more consecutive identical values of a site and metric."""
    return sequences.stuck_sensor_runs(_readings_once(spark, base))


def rolling_minute_average(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the trailing one-minute mean of its site's metric."""
    return sequences.rolling_minute_average(_readings(spark, base))


def silent_sites(spark: SparkSession, base: str) -> DataFrame:
    """Active registered sites without a usable reading of a metric."""
    return quality.silent_sites(_readings(spark, base), read_sites(spark, base))


def unknown_site_readings(spark: SparkSession, base: str) -> DataFrame:
    """Unregistered site ids in the feeds, with a suggested registered id."""
    return quality.unknown_site_readings(_readings(spark, base), read_sites(spark, base))


def retired_site_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings dated after their site's retirement."""
    return quality.retired_site_readings(_readings(spark, base), read_sites(spark, base))


def data_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Share of each hour's 5 s slots in which a registered site reported a metric."""
    return quality.data_completeness(_readings_once(spark, base), read_sites(spark, base))


def site_uptime_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per registered site and UTC day, time covered by reading sessions of each metric and of both."""
    return quality.site_uptime_daily(_readings_once(spark, base), read_sites(spark, base))


def hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Hourly count, min, max and mean per metric and site."""
    return stats.hourly_rollup(_readings(spark, base))


def daily_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Daily lowest and highest value per metric and site, with when each first occurred."""
    return stats.daily_extremes(_readings(spark, base))


def value_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Readings per metric in one-unit value bins."""
    return stats.value_histogram(_readings(spark, base))


def approx_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate hourly median and 95th percentile per metric and site."""
    return stats.approx_value_quantiles(_readings(spark, base))


def approx_distinct_sites_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct reporting sites per metric and hour."""
    return stats.approx_distinct_sites_hourly(_readings(spark, base))


def heavy_hitter_sites(spark: SparkSession, base: str) -> DataFrame:
    """Top five sites by reading volume per metric."""
    return stats.heavy_hitter_sites(_readings(spark, base))


def sampled_readings(spark: SparkSession, base: str) -> DataFrame:
    """A 1 % Bernoulli sample of readings, the same rate in every site and metric."""
    # Records are drawn by their places in the files, before any payload is decoded.
    records = read_feeds_with_places(spark, base)
    return rd.normalize_readings(stats.sampled_readings(records, row_key=["metric", "file", "row_index"]))


def zscore_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Readings more than four standard deviations from their site's mean."""
    return stats.zscore_anomalies(_readings_once(spark, base))


def asof_humidity_join(spark: SparkSession, base: str) -> DataFrame:
    """Each temperature reading with the latest same-site humidity reading within a minute before it."""
    return joins.asof_humidity_join(_readings_once(spark, base))


def interval_pairing(spark: SparkSession, base: str) -> DataFrame:
    """Each temperature reading with the nearest same-site humidity reading within 5 s."""
    return joins.interval_pairing(_readings_once(spark, base))


# Window-series analyses --------------------------------------------------

def cusum_drift_alarm(spark: SparkSession, base: str) -> DataFrame:
    """Windows where a site's temperature CUSUM crosses its alarm threshold."""
    return series.cusum_drift_alarm(windows.metric_averages(_readings(spark, base), TEMPERATURE.name))


def ewma_smoothing(spark: SparkSession, base: str) -> DataFrame:
    """Exponentially smoothed window averages per metric and site."""
    return series.ewma_smoothing(windows.window_average(_readings(spark, base)))


def rate_of_change_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Windows whose average jumped by more than a limit since the previous window."""
    return series.rate_of_change_alerts(_window_averages_once(spark, base))


# Curated readings and what builds on them ---------------------------------

def curated_readings(
    spark: SparkSession, base: str, curated_folder: str | None = None, rejected_folder: str | None = None
) -> DataFrame:
    """Write each physical reading once, under its registered site, and every rejected record with its reason.

    The copies of the curated readings and the rejected records add up to the
    records of both feeds.  Both tables are replaced; without folders they go
    to new ones in the shared checkpoint folder.  Returns the curated table.
    """
    records = rd.validated_readings(read_feeds(spark, base)).drop("reason", "valid")
    judged = curation.judge_readings(records, read_sites(spark, base))
    # Payloads are decoded once; only rejected ones are kept.
    judged = materialize(judged.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))))
    rejected = judged.where("reason is not null").select(
        "metric", "topic", "kafka_partition", "kafka_offset", "broker_ts", "key", F.col("payload").alias("value"), "reason"
    )
    rejected.write.mode("overwrite").parquet(rejected_folder or scratch_path(spark, "rejected_readings"))
    folder = curated_folder or scratch_path(spark, "curated_readings")
    rows = judged.count()
    curated = curation.curate_readings(judged, rows).withColumn("event_date", utc_date(F.col("event_ts")))
    (
        deal_out(curated, rows, "event_date", "site_id", "event_ts", ordered=True)
        .write.mode("overwrite").partitionBy("event_date").parquet(folder)
    )
    return spark.read.parquet(folder).select(*curation.CURATED_COLUMNS)


def _curated(spark: SparkSession, base: str) -> DataFrame:
    judged = curation.judge_readings(_readings(spark, base), read_sites(spark, base))
    return curation.curate_readings(judged, rows=read_feeds(spark, base).count())


def condensation_risk(spark: SparkSession, base: str) -> DataFrame:
    """Minutes in which moist air condenses on goods that are still as cold as the hour before."""
    return climate.condensation_risk(_curated(spark, base))


def cold_chain_compliance(spark: SparkSession, base: str) -> DataFrame:
    """Daily storage record of each medicine warehouse: time outside its band and mean kinetic temperature."""
    return climate.cold_chain_compliance(_curated(spark, base), read_sites(spark, base), read_band_profiles(spark, base))


def breach_early_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Minutes whose trend leads past a critical limit within a quarter of an hour, and whether it came true."""
    return climate.breach_early_warnings(_curated(spark, base), read_sites(spark, base), read_band_profiles(spark, base))


# Studies and reports above single sites -----------------------------------

def watermark_delay_study(spark: SparkSession, base: str) -> DataFrame:
    """For seven watermark delays, the windows a monitor would miss or report with a wrong status."""
    return studies.watermark_delay_study(_readings(spark, base))


def band_profile_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Every site's alert counts under each band profile, compared with its own."""
    return studies.band_profile_backtest(_aligned(spark, base), read_sites(spark, base), read_band_profiles(spark, base))


def regional_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Incidents that hit several sites of a region at once, such as power cuts and heat waves."""
    return regions.regional_incidents(site_band_status(spark, base), read_sites(spark, base))


def alert_totals(spark: SparkSession, base: str) -> DataFrame:
    """Alert totals by hour and day for sites, regions, goods classes and the whole company."""
    return regions.alert_totals(site_band_status(spark, base), read_sites(spark, base))


def rolling_summaries(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Sites reporting and typical values over the last three hours, from stored hourly summaries."""
    folder = folder or scratch_path(spark, "hourly_summaries")
    summaries.add_summaries(summaries.summarize_hours(_readings(spark, base), read_sites(spark, base)), folder, "all")
    return summaries.summaries_over_span(summaries.read_summaries(spark, folder))


def silence_alarms(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream both feeds and the registry; alarms for sites silent for over a minute, and their all-clears."""
    folder = folder or scratch_path(spark, "silence_alarms")
    since = read_feeds(spark, base).agg(F.min("broker_ts")).first()[0]
    notices = f"{folder}/notices"
    if since is not None:
        # A glob keeps each table's folder as the stream's base path.
        records = messages.read_topic(spark, folders={m: table_path(base, f"{m}_fee[d]") for m in ("temperature", "humidity")})
        registry = spark.readStream.schema(read_sites(spark, base).schema).parquet(table_path(base, "site[s]"))
        silence.start_silence_alarms(
            records, registry, since=since, checkpoint=f"{folder}/checkpoint", folder=notices, trigger={"availableNow": True}
        ).awaitTermination()
    else:
        spark.createDataFrame([], silence.NOTICE_TABLE).write.mode("append").parquet(notices)
    return spark.read.schema(silence.NOTICE_TABLE).parquet(notices)


# Models ------------------------------------------------------------------

def spoilage_holdout_test(spark: SparkSession, base: str, quality_folder: str | None = None) -> DataFrame:
    """Predict later release checks from earlier ones; how well is written to a one-row table and logged."""
    scored = materialize(models.spoilage_holdout(read_table(spark, base, "release_checks"), _readings(spark, base), read_sites(spark, base)))
    folder = quality_folder or scratch_path(spark, "spoilage_holdout_quality")
    models.holdout_quality(scored).write.mode("overwrite").parquet(folder)
    log.info("held-out quality: %s", spark.read.parquet(folder).first())
    return scored



def kmeans_site_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Registered sites clustered by climate profile."""
    return models.kmeans_site_profiles(_statuses(spark, base), read_sites(spark, base))


def spoilage_risk_model(spark: SparkSession, base: str) -> DataFrame:
    """Spoilage probability of every inspection from its site's prior-hour conditions."""
    return models.spoilage_risk_model(check_conditions_before(spark, base), read_sites(spark, base))


def condition_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next-hour average per site and metric from its recent trend."""
    return models.condition_forecast(_window_averages_once(spark, base))
