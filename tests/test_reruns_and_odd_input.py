"""Odd payloads and event times, and jobs that write tables and are run again or break off."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hygrotherm.functions.payload import decode_payload
from hygrotherm.functions.timeparse import parse_event_time
from hygrotherm.operators.joins import interval_pairing
from hygrotherm.plans import backfill, jobs
from hygrotherm.sources import status_table
from tests.conftest import data_dir

TIMES = {
    "2024": "2024-01-01 00:00:00",
    "2024-02": "2024-02-01 00:00:00",
    "2024-02-03": "2024-02-03 00:00:00",
    "2024-02-03T04:05": "2024-02-03 04:05:00",
    "2024-02-03 04:05Z": "2024-02-03 04:05:00",
    "2024-02-03T04:05+07:00": "2024-02-02 21:05:00",
    "2024-02-03T04:05:06": "2024-02-03 04:05:06",
    "2024-02-03T04:05:06-01:30": "2024-02-03 05:35:06",
    "2024-02-03T04:05:06.5Z": "2024-02-03 04:05:06.5",
    "2024-02-03T04:05:06Z\n": None,
    "2024\n": None,
    "2024-02-30": None,
    "2024-02-03T04": None,
}


def test_event_time_forms(spark):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", parse_event_time(F.col("t")).cast("string").alias("p"))
    assert {r["t"]: r["p"] for r in rows.collect()} == TIMES


def test_only_single_json_objects_decode(spark):
    good = ['{"id_lokasi": "a"}', ' {"id_lokasi": "a}{"} \n', '{"x": {"y": [1]}, "id_lokasi": "a"}', '{"id_lokasi": 12345678.5}']
    bad = ['{"id_lokasi": "a"} x', '{"id_lokasi": "a"}{"b": 1}', "{'id_lokasi': 'a'}", '{"id_lokasi": "a"},{"b": 1}', '{"id_lokasi": "a"}}', '{"id_lokasi": "a"}]']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    fields = decode_payload(F.col("t"), F.lit("temperature"))
    found = rows.select("i", fields["is_object"].alias("o"), fields["site_raw"].alias("s")).orderBy("i").collect()
    assert [r["s"] for r in found] == ["a", "a}{", "a", "12345678.5"] + [None] * len(bad)
    assert [r["o"] for r in found] == [True] * len(good) + [False] * len(bad)


def _statuses(spark, start, hours):
    first = dt.datetime(2025, 6, 2) + dt.timedelta(hours=start)
    rows = [("s", t, t + dt.timedelta(seconds=15), 20.0, 60.0, str(start)) for t in (first + dt.timedelta(hours=h) for h in range(hours))]
    return spark.createDataFrame(rows, status_table._STATUS_SCHEMA)


def test_backfill_replaces_its_span_only(spark, scratch_dir):
    path = f"{scratch_dir}/status"
    backfill.write_status_table(_statuses(spark, 0, 24), path)
    backfill.write_status_table(_statuses(spark, 23, 20), path, start=dt.datetime(2025, 6, 3))
    backfill.write_status_table(_statuses(spark, 30, 4), path)
    found = [r[0] for r in spark.read.parquet(path).orderBy("window_start").select("status").collect()]
    assert found == ["0"] * 24 + ["23"] * 6 + ["30"] * 4 + ["23"] * 9


def test_backfill_clears_days_of_its_span_without_new_windows(spark, scratch_dir):
    path = f"{scratch_dir}/status"
    backfill.write_status_table(_statuses(spark, 0, 72), path)
    span = dt.datetime(2025, 6, 2, 12), dt.datetime(2025, 6, 4)
    backfill.write_status_table(_statuses(spark, 13, 3), path, *span)
    found = [r[0] for r in spark.read.parquet(path).orderBy("window_start").select("status").collect()]
    assert found == ["0"] * 12 + ["13"] * 3 + ["0"] * 24


def test_a_merge_that_breaks_off_leaves_the_table(spark, scratch_dir, monkeypatch):
    table = f"{scratch_dir}/merged"
    status_table.merge_statuses(spark, table, _statuses(spark, 0, 5))

    def fail(*args):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as m:
        m.setattr(status_table, "_publish", fail)
        with pytest.raises(OSError):
            status_table.merge_statuses(spark, table, _statuses(spark, 3, 5))
    assert {r["status"] for r in status_table.read_status_table(spark, table).collect()} == {"0"}
    assert status_table.merge_statuses(spark, table, _statuses(spark, 3, 5)).count() == 8
    with pytest.raises(RuntimeError):
        status_table._publish(spark, table, json.dumps({"days": {}}), "an older version")
    assert status_table.read_status_table(spark, table).count() == 8
    open(f"{table}/_CURRENT", "w").close()
    with pytest.raises(Exception):
        status_table.read_status_table(spark, table)


def test_ingest_twice_leaves_the_same_rows(spark, scratch_dir):
    folders = [f"{scratch_dir}/readings", f"{scratch_dir}/quarantine"]
    counts = []
    for _ in range(2):
        every = jobs.ingest_feeds_to_tables(spark, data_dir("sf0.001"), *folders)
        counts.append([spark.read.parquet(f).count() for f in folders])
    assert counts[0] == counts[1] and sum(counts[0]) == every.count()


def test_sample_of_a_folder_is_part_of_its_readings(spark):
    base = data_dir("sf0.01")
    readings, sample = jobs.normalize_readings(spark, base), jobs.sampled_readings(spark, base)
    n, kept = readings.count(), sample.count()
    assert abs(kept - 0.01 * n) < 5 * (0.0099 * n) ** 0.5
    assert sample.exceptAll(readings).isEmpty() and sample.exceptAll(jobs.sampled_readings(spark, base)).isEmpty()


def test_pairing_refuses_a_span_beyond_its_buckets(spark):
    with pytest.raises(ValueError):
        interval_pairing(None, within_s=200.0)
