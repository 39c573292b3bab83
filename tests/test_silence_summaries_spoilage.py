"""Silence alarms over restarts, stored summaries and the held-out spoilage test, against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hygrotherm.operators import summaries
from hygrotherm.plans import jobs, models
from hygrotherm.sources.tables import  read_sites
from hygrotherm.streaming.silence import start_silence_alarms
from tests import brute
from tests.compare import rows_equal
from tests.conftest import data_dir

LIMIT = dt.timedelta(seconds=60)


def expected_notices(base):
    heard = defaultdict(list)
    records = brute.readings(base)
    for r in records:
        heard[r["site_id"]].append(r["broker_ts"])
    start, end = (f(r["broker_ts"] for r in records) for f in (min, max))
    out = []
    for site in pq.read_table(f"{base}/sites.parquet").to_pylist():
        if site["retired_on"] is None:
            times = [start, *sorted(heard[site["site_id"]]), None]
            for last, following in zip(times, times[1:], strict=False):
                if (following or end) - last > LIMIT:
                    out.append((site["site_id"], last, "ALARM", last + LIMIT))
                    if following:
                        out.append((site["site_id"], last, "ALL_CLEAR", following))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_silence_alarms(spark, scale):
    expected = expected_notices(data_dir(scale))
    assert expected
    got = [tuple(r) for r in jobs.silence_alarms(spark, data_dir(scale)).collect()]
    assert not rows_equal(got, expected)[:5]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_summaries_of_several_runs(spark, scratch_dir, scale):
    base = data_dir(scale)
    readings, sites = jobs.normalize_readings(spark, base), read_sites(spark, base)
    for run in ("0", "1", "2", "1"):  # one run is repeated
        part = readings.where(F.pmod(F.xxhash64("kafka_offset"), F.lit(3)) == int(run))
        summaries.add_summaries(summaries.summarize_hours(part, sites), scratch_dir, run)
    region = {s["site_id"]: s["region"].strip().upper() for s in pq.read_table(f"{base}/sites.parquet").to_pylist()}
    values, names = defaultdict(list), defaultdict(set)
    for r in readings.where("value is not null and event_ts is not null").collect():
        if r["site_id"] in region:
            hour = r["event_ts"].replace(minute=0, second=0, microsecond=0)
            values[r["metric"], region[r["site_id"]], hour].append(r["value"])
            names[r["metric"], region[r["site_id"]], hour].add(r["site_id"])
    found = summaries.summaries_over_span(summaries.read_summaries(spark, scratch_dir)).collect()
    assert len(found) == len(values)
    for metric, place, hour, count, reporting, *quantiles in found:
        span = [(metric, place, hour - i * dt.timedelta(hours=1)) for i in range(3)]
        held = sorted(v for k in span for v in values.get(k, []))
        assert count == len(held)
        exact = len(set().union(*[names.get(k, set()) for k in span]))
        assert abs(reporting - exact) <= 0.05 * exact
        for p, q in zip((0.5, 0.95), quantiles, strict=True):
            rank = math.ceil(p * count)
            low, high = held.index(q) + 1, len(held) - held[::-1].index(q)
            assert low - 0.01 * count <= rank <= high + 0.01 * count


def test_spoilage_holdout(spark, scratch_dir):
    base = data_dir("sf0.01")
    scored = jobs.spoilage_holdout_test(spark, base, scratch_dir).collect()
    checks = [c for c in pq.read_table(f"{base}/release_checks.parquet").to_pylist() if c["spoiled"] is not None]
    checks.sort(key=lambda c: (c["checked_at"], c["release_id"]))
    later = checks[len(checks) * 7 // 10 :]
    assert sorted(r["release_id"] for r in scored) == sorted(c["release_id"] for c in later)
    spoiled, good = ([r["spoiled_probability"] for r in scored if r["spoiled"] == s] for s in (True, False))
    ordered = sum((a > b) + (a == b) / 2 for a in spoiled for b in good) / (len(spoiled) * len(good))
    quality = spark.read.parquet(scratch_dir).first()
    assert quality["ordered_pairs"] == pytest.approx(ordered) and ordered > 0.75
    # Outcomes of later checks change nothing that was learned.
    changed = F.when(F.col("release_id").isin([c["release_id"] for c in later]), ~F.col("spoiled")).otherwise(F.col("spoiled"))
    table = spark.read.parquet(f"{base}/release_checks.parquet").withColumn("spoiled", changed)
    again = models.spoilage_holdout(table, jobs.normalize_readings(spark, base), read_sites(spark, base)).collect()
    assert {r["release_id"]: r["spoiled_probability"] for r in again} == pytest.approx({r["release_id"]: r["spoiled_probability"] for r in scored})


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_spoilage_holdout_with_few_checks(spark, rows):
    base = data_dir("sf0.001")
    checks = spark.read.parquet(f"{base}/release_checks.parquet").where("spoiled").orderBy("checked_at").limit(rows)
    scored = models.spoilage_holdout(checks, jobs.normalize_readings(spark, base), read_sites(spark, base)).collect()
    assert [r["spoiled_probability"] for r in scored] == {0: [], 1: [0.5], 3: [1.0]}[rows]
