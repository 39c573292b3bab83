"""Physical-plan checks: column pruning at the scan, one shuffle for alignment, no Python in the plan."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from hygrotherm.functions.numeric import exact_average
from hygrotherm.operators import series, studies, windows
from hygrotherm.operators.readings import normalize_readings
from hygrotherm.plans import jobs
from hygrotherm.plans.backfill import site_window_status
from hygrotherm.sources.tables import read_feed
from tests.conftest import data_dir


@pytest.fixture(autouse=True)
def uncached(spark):
    # Plans are checked as planned from the tables, not from data other tests cached.
    spark.catalog.clearCache()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_backfill_plan(spark):
    df = jobs.status_backfill(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<value:binary>" in line for line in scans)
    assert "Python" not in plan
    assert "HashAggregate" in plan and "Expand" in plan


def test_no_python_evaluation_in_operator_plans(spark):
    base = data_dir("sf0.01")
    for name in ["site_band_status", "reading_gaps", "stuck_sensor_runs", "asof_humidity_join",
                 "late_reading_audit", "hourly_rollup", "ewma_smoothing", "check_conditions_before"]:
        plan = _plan(getattr(jobs, name)(spark, base))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name


def _logical_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def _filters(df):
    return [line for line in _logical_plan(df).splitlines() if "Filter" in line]


def _feed_readings(spark):
    return normalize_readings(read_feed(spark, data_dir("sf0.001"), "temperature"))


def test_window_averages_parse_each_payload_once(spark):
    plan = _logical_plan(windows.align_metrics(_feed_readings(spark)))
    assert plan.count("kelembaban_val,DoubleType") == 1


def test_status_filter_does_not_compute_averages_again(spark):
    filters = _filters(series.alert_episodes(site_window_status(_feed_readings(spark))))
    assert any("temperature_avg" in f for f in filters)
    assert not any("aggregateexpression" in f for f in filters)


def test_delay_study_divides_once_for_each_average(spark):
    plan = _logical_plan(studies.watermark_delay_study(_feed_readings(spark)))
    # A positive and a negative form for each of the two metrics.
    assert plan.count(" div ") == 4


def test_smoothing_holds_no_list_of_earlier_rows(spark):
    assert "collect_list" not in _logical_plan(series.ewma_smoothing(windows.window_average(_feed_readings(spark))))


@pytest.mark.parametrize("values", [
    [0.005], [-0.005], [0.0049999], [1.0000005, -1.0], [0.0149995], [999.995, 1000.005], [1000.0, 0.015], [-2.5, -2.51, 1e21],
    [0.0049995], [21.374999999999996, 21.375], [0.0000005, 0.0099995],
])
def test_averages_equal_decimal_arithmetic(spark, values):
    six, two = Decimal("0.000001"), Decimal("0.01")
    total = sum(Decimal(repr(v)).quantize(six, ROUND_HALF_UP) for v in values)
    expected = float((total / len(values)).quantize(two, ROUND_HALF_UP))
    rows = spark.createDataFrame([(v,) for v in values], "value double")
    assert rows.agg(exact_average(F.col("value"))).first()[0] == expected
