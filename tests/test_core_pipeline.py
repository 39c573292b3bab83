"""The decode -> normalize -> align -> classify chain against a plain-Python version."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hygrotherm.operators.readings import decode_readings, normalize_readings
from hygrotherm.plans.backfill import status_backfill
from hygrotherm.sources.tables import read_feeds
from tests import brute
from tests.conftest import data_dir


def _utc(ts):
    return None if ts is None else ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, scale):
    base = data_dir(scale)
    expected = sorted(
        [(r["metric"], r["kafka_partition"], r["kafka_offset"], r["site_id"], r["value"], r["event_ts"])
         for r in brute.readings(base)],
        key=repr,
    )
    got = normalize_readings(read_feeds(spark, base)).collect()
    got = sorted(
        [(r.metric, r.kafka_partition, r.kafka_offset, r.site_id, r.value, _utc(r.event_ts)) for r in got],
        key=repr,
    )
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches[:5]


def test_decode_keeps_nan_and_rejects_quoted_numbers(spark):
    # Payloads made up for the test, covering the irregular forms of the wire format.
    payloads = [
        b'{"id_lokasi": "G1", "suhu_val": NaN, "timestamp_event": "2024-01-01T00:00:01"}',
        b'{"id_lokasi": "G1", "suhu_val": "NaN", "timestamp_event": "2024"}',
        b'{"id_lokasi": 7, "suhu_val": 1, "timestamp_event": 1748822768.5}',
        b'{"id_lokasi": true, "suhu_val": "21.5", "timestamp_event": null}',
        b'{"ID_LOKASI": "G1", "suhu_val": 2.5, "debug": {"a": [1, 2]}}',
        b'[{"id_lokasi": "G1"}]', b"", b"\xff\xfe\x00garbled", None, b'{"id_lokasi": "G1", "suhu_va',
    ]
    df = spark.createDataFrame(
        [("temperature", "t", 0, i, dt.datetime(2024, 1, 1), None, p) for i, p in enumerate(payloads)],
        "metric string, topic string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, key binary, value binary",
    )
    rows = {r.kafka_offset: r for r in decode_readings(df).collect()}
    import math
    assert rows[0].site_raw == "G1" and math.isnan(rows[0].value)
    assert rows[1].value is None and rows[1].timestamp_text == "2024"
    assert (rows[2].site_raw, rows[2].value, rows[2].timestamp_text) == ("7", 1.0, "1748822768.5")
    assert (rows[3].site_raw, rows[3].value, rows[3].timestamp_text) == (None, None, None)
    assert (rows[4].site_raw, rows[4].value) == (None, 2.5)
    for i in range(5, 10):
        assert (rows[i].site_raw, rows[i].value, rows[i].timestamp_text) == (None, None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_status_backfill_matches_python(spark, scale):
    base = data_dir(scale)
    exp = brute.aligned(brute.readings(base))
    got = status_backfill(spark, base).collect()
    assert len(got) == len(exp)
    bad = []
    for r in got:
        key = (r.site_id, _utc(r.window_start))
        t, h = exp[key]
        if (r.temperature_avg, r.humidity_avg, r.status) != (t, h, brute.status(t, h)):
            bad.append((key, r, (t, h)))
        assert r.window_end - r.window_start == dt.timedelta(seconds=15)
    assert not bad[:5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_union_alignment_equals_join_form(spark, scale):
    from hygrotherm.operators import windows
    from hygrotherm.plans.backfill import readings_from_tables

    r = readings_from_tables(spark, data_dir(scale))
    joined = windows.join_windows(windows.metric_averages(r, "temperature"), windows.metric_averages(r, "humidity"))
    join_form = joined.select(
        F.coalesce("t_site_id", "h_site_id").alias("site_id"),
        F.coalesce("t_window_start", "h_window_start").alias("window_start"),
        F.coalesce("t_window_end", "h_window_end").alias("window_end"),
        "temperature_avg", "humidity_avg",
    )
    union_form = windows.align_metrics(r)
    a = sorted(map(tuple, join_form.collect()), key=repr)
    b = sorted(map(tuple, union_form.collect()), key=repr)
    assert a == b and a


def test_feeds_are_dealt_out_only_on_request(spark):
    from hygrotherm.sources.tables import read_feeds

    base = data_dir("sf0.001")
    plain, dealt = read_feeds(spark, base), read_feeds(spark, base, partitions=5)
    assert "Repartition" not in plain._jdf.queryExecution().optimizedPlan().toString()
    assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == plain.count()
