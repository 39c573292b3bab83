"""Sketches and models checked against exact counts, plain least squares, and model-level properties."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hygrotherm.operators import windows
from hygrotherm.plans import jobs, models
from hygrotherm.plans.backfill import readings_from_tables, status_backfill
from tests.conftest import data_dir

UTC = dt.timezone.utc


def _u(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_condition_forecast_is_the_least_squares_line(spark, base):
    avgs = windows.window_average(readings_from_tables(spark, base)).where(
        F.col("avg_value").isNotNull() & F.col("site_id").isNotNull()
    ).collect()
    series = defaultdict(list)
    for r in avgs:
        series[(r.metric, r.site_id)].append((_u(r.window_start), float(r.avg_value)))
    got = {(r.metric, r.site_id): r for r in models.condition_forecast(
        windows.window_average(readings_from_tables(spark, base))).collect()}
    assert set(got) == set(series)
    for key, pts in series.items():
        last = max(t for t, _ in pts)
        recent = [(t, v) for t, v in pts if t > last - dt.timedelta(hours=1)]
        x = np.array([(t - last).total_seconds() / 3600 for t, _ in recent])
        y = np.array([v for _, v in recent])
        r = got[key]
        assert r.fit_windows == len(recent)
        if len(recent) > 1 and np.ptp(x) > 0:
            slope, intercept = np.polyfit(x, y, 1)
            want = intercept + slope * 0.5
            assert math.isclose(r.slope_per_hour, slope, rel_tol=1e-6, abs_tol=1e-6)
        else:
            want = y.mean()
        assert abs(r.forecast_avg - want) <= 0.005 + 1e-9
        assert _u(r.forecast_to) - _u(r.forecast_from) == dt.timedelta(hours=1)


def test_spoilage_risk_model_scores_every_check(spark, base):
    got = jobs.spoilage_risk_model(spark, base).collect()
    checks = spark.read.parquet(f"{base}/goods_checks.parquet")
    assert len(got) == checks.count()
    assert len({r.check_id for r in got}) == checks.select("check_id").distinct().count()
    for r in got:
        assert 0.0 <= r.spoil_probability <= 1.0
        assert r.predicted_spoiled == (r.spoil_probability > 0.5)
    decided = [r for r in got if r.spoiled is not None]
    assert decided
    # The fitted model is at least as good on its training data as the base rate alone.
    rate = sum(r.spoiled for r in decided) / len(decided)

    def loss(p, y):
        p = min(max(p, 1e-12), 1 - 1e-12)
        return -(math.log(p) if y else math.log(1 - p))

    model_loss = sum(loss(r.spoil_probability, r.spoiled) for r in decided) / len(decided)
    base_loss = sum(loss(rate, r.spoiled) for r in decided) / len(decided)
    assert model_loss <= base_loss + 1e-3


def test_kmeans_site_profiles(spark, base):
    statuses = status_backfill(spark, base)
    registered = {r.site_id for r in spark.read.parquet(f"{base}/sites.parquet").collect()}
    rows = [r for r in statuses.collect() if r.site_id in registered]
    hourly = defaultdict(lambda: defaultdict(list))
    for r in rows:
        hourly[r.site_id][_u(r.window_start).replace(minute=0, second=0, microsecond=0)].append(r)
    alerts = {"CRITICAL_HOT_HUMID", "CRITICAL_COLD_DRY", "WARNING_HOT", "WARNING_COLD", "WARNING_HUMID", "WARNING_DRY"}

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    def pstd(xs):
        xs = [x for x in xs if x is not None]
        if not xs:
            return None
        m = sum(xs) / len(xs)
        return math.sqrt(sum((x - m) ** 2 for x in xs) / len(xs))

    want = {}
    for site, hours in hourly.items():
        t = [mean([w.temperature_avg for w in ws]) for ws in hours.values()]
        h = [mean([w.humidity_avg for w in ws]) for ws in hours.values()]
        n = sum(len(ws) for ws in hours.values())
        al = sum(1 for ws in hours.values() for w in ws if w.status in alerts)
        miss = sum(1 for ws in hours.values() for w in ws if w.temperature_avg is None or w.humidity_avg is None)
        want[site] = [mean(t), pstd(t), mean(h), pstd(h), al / n, miss / n]

    got = jobs.kmeans_site_profiles(spark, base).collect()
    assert {r.site_id for r in got} == set(want)
    k = 4
    means = [mean([w[i] for w in want.values()]) or 0.0 for i in range(len(models.PROFILE_FEATURES))]
    for r in got:
        assert 0 <= r.cluster < k
        for name, w, average in zip(models.PROFILE_FEATURES, want[r.site_id], means):
            assert math.isclose(getattr(r, name), w if w is not None else average, rel_tol=1e-9, abs_tol=1e-9), name
    # Assignments are (close to) a Lloyd fixed point in the standardised space.
    x = np.array([[getattr(r, c) for c in models.PROFILE_FEATURES] for r in got])
    sd = x.std(axis=0, ddof=1)
    z = (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1.0)
    labels = np.array([r.cluster for r in got])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    nearest = [min(centres, key=lambda c: np.sum((p - centres[c]) ** 2)) for p in z]
    assert np.mean(np.array(nearest) == labels) >= 0.9
