"""Status truth table, rounding and window edges, and the encode/decode round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hygrotherm.operators import conditions, windows
from hygrotherm.operators.readings import normalize_readings
from hygrotherm.plans.reports import status_report

TRUTH_TABLE = [
    (None, None, "NO_DATA"),
    (None, 90.0, "TEMPERATURE_MISSING"),
    (35.0, None, "HUMIDITY_MISSING"),
    (30.01, 75.01, "CRITICAL_HOT_HUMID"),
    (14.99, 39.99, "CRITICAL_COLD_DRY"),
    (30.01, 75.0, "WARNING_HOT"),
    (31.0, 35.0, "WARNING_HOT"),
    (14.99, 40.0, "WARNING_COLD"),
    (14.0, 80.0, "WARNING_COLD"),
    (30.0, 75.01, "WARNING_HUMID"),
    (15.0, 39.99, "WARNING_DRY"),
    (18.0, 50.0, "OPTIMAL"),
    (25.0, 65.0, "OPTIMAL"),
    (17.99, 50.0, "NEEDS_ATTENTION"),
    (18.0, 49.99, "NEEDS_ATTENTION"),
    (25.01, 65.0, "NEEDS_ATTENTION"),
    (25.0, 65.01, "NEEDS_ATTENTION"),
    (30.0, 75.0, "NEEDS_ATTENTION"),
    (15.0, 40.0, "NEEDS_ATTENTION"),
]


def test_status_truth_table(spark):
    rows = [("S", dt.datetime(2024, 1, 1, 0, 0, i), dt.datetime(2024, 1, 1, 0, 0, i + 15), t, h)
            for i, (t, h, _) in enumerate(TRUTH_TABLE)]
    aligned = spark.createDataFrame(
        rows, "site_id string, window_start timestamp, window_end timestamp, temperature_avg double, humidity_avg double"
    )
    got = {r.window_start.second: r for r in conditions.classify_status(aligned).collect()}
    for i, (_, _, expected) in enumerate(TRUTH_TABLE):
        assert got[i].status == expected, TRUTH_TABLE[i]
    filled = {r.window_start.second: r for r in conditions.impute_midpoint(aligned).collect()}
    assert (filled[0].temperature_filled, filled[0].humidity_filled) == (21.5, 57.5)


def _readings(spark, rows):
    return spark.createDataFrame(
        [("temperature", 0, i, dt.datetime(2024, 1, 1), "S", v, ts) for i, (v, ts) in enumerate(rows)],
        "metric string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, site_id string, value double, event_ts timestamp",
    )


@pytest.mark.parametrize("values,avg,shown", [
    ([20.02, 20.03], 20.03, 20.0),
    ([24.449], 24.45, 24.5),
    ([30.004], 30.0, 30.0),
    ([30.00, 30.01], 30.01, 30.0),
    ([20.0, 20.0, 26.0, None], 22.0, 22.0),
    ([None], None, None),
    ([-0.005], -0.01, -0.0),
    ([1e20, 20.0], 5.000000000000000001e19, 5e19),
    ([1e300, 1.0, None], 5e299, 5e299),
    ([float("inf"), float("nan"), 7.0], 7.0, 7.0),
])
def test_exact_average_and_display_rounding(spark, values, avg, shown):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 7)
    r = _readings(spark, [(v, t0) for v in values])
    a = windows.window_average(r).where(F.col("window_start") == dt.datetime(2024, 1, 1, 0, 0, 5)).collect()
    assert len(a) == 1 and a[0].avg_value == avg
    aligned = windows.align_metrics(r)
    rep = status_report(conditions.classify_status(aligned)).where(
        F.col("window_start") == dt.datetime(2024, 1, 1, 0, 0, 5)).collect()
    assert rep[0].temperature_c == shown


def test_window_edges(spark):
    r = _readings(spark, [(20.0, dt.datetime(2024, 1, 1, 0, 0, 15)), (21.0, None)])
    starts = sorted(x.window_start.second for x in windows.sliding_windows(r).collect())
    assert starts == [5, 10, 15]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_readings_round_trip(spark, scale, scratch_dir):
    from collections import Counter
    from decimal import ROUND_HALF_UP, Decimal

    from hygrotherm.config import METRICS
    from hygrotherm.plans import jobs
    from tests import brute
    from tests.conftest import data_dir

    base = data_dir(scale)
    metric_of = {m.topic: m.name for m in METRICS}
    got = Counter()
    for msg in jobs.publish_readings(spark, base, scratch_dir + "/published").collect():
        assert msg.key is None
        metric = metric_of[msg.topic]
        ok, site, value, ts = brute.decode(msg.value, metric)
        assert ok
        got[(metric, site, value, brute.parse_ts(ts))] += 1
    want = Counter()
    for r in brute.readings(base):
        if r["site_id"] is not None and r["event_ts"] is not None:
            v = r["value"]
            if v is not None:
                v = float(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            want[(r["metric"], r["site_id"], v, r["event_ts"])] += 1
    assert got == want
