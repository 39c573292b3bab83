"""Window-series analyses, look-back joins, sketches and table jobs against direct Python versions."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hygrotherm.operators import joins, series, windows
from hygrotherm.plans import jobs
from hygrotherm.plans.backfill import readings_from_tables, status_backfill
from hygrotherm.sources.tables import read_goods_checks
from tests.conftest import data_dir

ALERTS = ["CRITICAL_HOT_HUMID", "CRITICAL_COLD_DRY", "WARNING_HOT", "WARNING_COLD", "WARNING_HUMID", "WARNING_DRY"]


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def statuses(spark, base):
    return status_backfill(spark, base).cache()


@pytest.fixture(scope="module")
def avgs(spark, base):
    return windows.window_average(readings_from_tables(spark, base)).cache()


def _by_site(rows, key="site_id"):
    out = defaultdict(list)
    for r in rows:
        out[r[key]].append(r)
    for v in out.values():
        v.sort(key=lambda r: r["window_start"])
    return out


def test_alert_episodes(statuses):
    rows = [r.asDict() for r in statuses.collect()]
    exp = set()
    for site, rs in _by_site(rows).items():
        cur = []
        for r in rs + [None]:
            if r is not None and r["status"] in ALERTS and (
                    not cur or r["window_start"] - cur[-1]["window_start"] == dt.timedelta(seconds=5)):
                cur.append(r)
                continue
            if cur:
                worst = min(ALERTS.index(x["status"]) for x in cur)
                exp.add((site, cur[0]["window_start"], cur[-1]["window_end"], len(cur), ALERTS[worst],
                         sum(x["status"].startswith("CRITICAL_") for x in cur)))
            cur = [r] if r is not None and r["status"] in ALERTS else []
    got = {tuple(r) for r in series.alert_episodes(statuses).collect()}
    assert got == exp


def test_cusum_and_ewma(avgs):
    rows = [r.asDict() for r in avgs.where("avg_value IS NOT NULL AND site_id IS NOT NULL").collect()]
    exp_cusum, exp_ewma = set(), {}
    groups = defaultdict(list)
    for r in rows:
        groups[(r["metric"], r["site_id"])].append(r)
    for (m, site), rs in groups.items():
        rs.sort(key=lambda r: r["window_start"])
        e = None
        for r in rs:
            e = r["avg_value"] if e is None else 0.3 * r["avg_value"] + 0.7 * e
            exp_ewma[(m, site, r["window_start"])] = e
        if m == "temperature":
            s = 0.0
            for r in rs:
                prev, s = s, max(0.0, s + r["avg_value"] - 21.5 - 0.5)
                if s > 5 and prev <= 5:
                    exp_cusum.add((site, r["window_start"], round(s, 6)))
    got_c = {(r.site_id, r.window_start, round(r.cusum, 6))
             for r in series.cusum_drift_alarm(avgs.where(F.col("metric") == "temperature")).collect()}
    assert got_c == exp_cusum
    got_e = series.ewma_smoothing(avgs).collect()
    assert len(got_e) == len(exp_ewma)
    for r in got_e:
        assert math.isclose(r.ewma, exp_ewma[(r.metric, r.site_id, r.window_start)], rel_tol=1e-12)


def test_rate_of_change(avgs):
    rows = {(r.metric, r.site_id, r.window_start): r.avg_value for r in avgs.collect()
            if r.site_id is not None and r.avg_value is not None}
    exp = set()
    for (m, s, w), v in rows.items():
        p = rows.get((m, s, w - dt.timedelta(seconds=5)))
        if p is not None:
            d = round(v - p, 2)
            if abs(d) > (3.0 if m == "temperature" else 10.0):
                exp.add((m, s, w, d))
    got = {(r.metric, r.site_id, r.window_start, r.delta) for r in series.rate_of_change_alerts(avgs).collect()}
    assert got == exp


def test_check_conditions_before(spark, base, statuses):
    checks = read_goods_checks(spark, base)
    st = [r.asDict() for r in statuses.collect()]
    by_site = defaultdict(list)
    for r in st:
        by_site[r["site_id"]].append(r)
    got = {r.check_id: r for r in joins.check_conditions_before(checks, statuses).collect()}
    cs = checks.collect()
    assert len(got) == len(cs)
    for c in cs:
        at = c.checked_at
        ws = [w for w in by_site.get(c.site_id, [])
              if w["window_start"] >= at - dt.timedelta(hours=1) and w["window_end"] <= at]
        g = got[c.check_id]
        assert g.window_count == len(ws)
        assert g.alert_windows == sum(w["status"] in ALERTS for w in ws)
        assert g.critical_windows == sum(w["status"].startswith("CRITICAL_") for w in ws)
        tv = [w["temperature_avg"] for w in ws if w["temperature_avg"] is not None]
        assert g.max_temperature_avg == (max(tv) if tv else None)


def test_status_table_merge_equals_backfill(spark, base, statuses):
    got = jobs.status_table_merge(spark, base)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, statuses.collect()), key=repr)


def test_status_table_merge_equals_backfill_on_odd_rows(spark):
    odd = data_dir("odd")
    got = jobs.status_table_merge(spark, odd)
    want = status_backfill(spark, odd)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_status_table_merge_rewrites_only_touched_days(spark, scratch_dir):
    from hygrotherm.sources import status_table

    def row(site, day, sec, status):
        start = dt.datetime(2024, 3, day, 12, 0, sec)
        return (site, start, start + dt.timedelta(seconds=15), 20.0, 55.0, status)

    schema = "site_id string, window_start timestamp, window_end timestamp, " \
             "temperature_avg double, humidity_avg double, status string"
    table = scratch_dir + "/statuses"
    # Three days; the NULL site is a key of its own.
    first = [row("a", 1, 0, "OPTIMAL"), row("a", 2, 0, "OPTIMAL"), row(None, 2, 5, "OPTIMAL"), row("b", 3, 0, "OPTIMAL")]
    status_table.merge_statuses(spark, table, spark.createDataFrame(first, schema))
    before = status_table.status_manifest(spark, table)
    assert len(before) == 3
    # Replace two keys of day 2 and add one key on a new day 4.
    second = [row(None, 2, 5, "WARNING_HOT"), row("a", 2, 0, "WARNING_DRY"), row("c", 4, 0, "OPTIMAL")]
    got = status_table.merge_statuses(spark, table, spark.createDataFrame(second, schema))
    after = status_table.status_manifest(spark, table)

    def day(d):
        return (dt.date(2024, 3, d) - dt.date(1970, 1, 1)).days

    assert after[day(1)] == before[day(1)] and after[day(3)] == before[day(3)]
    assert after[day(2)] != before[day(2)] and day(4) in after
    want = {(r[0], r[1]): r[5] for r in first}
    want.update({(r[0], r[1]): r[5] for r in second})
    assert {(r.site_id, r.window_start): r.status for r in got.collect()} == want
    assert got.count() == len(want)
