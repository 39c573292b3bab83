"""Curated readings, minute climate, what-if studies and regional reports against plain Python."""

import datetime as dt
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from hygrotherm.operators import studies
from hygrotherm.plans import jobs
from tests import brute
from tests.compare import rows_equal
from tests.conftest import data_dir

SCALES = ["sf0.001", "odd"]
MINUTE = dt.timedelta(minutes=1)
LIMITS = ("critical_low", "ideal_low", "ideal_high", "critical_high")


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def check(df, expected, **options):
    got = [tuple(r) for r in df.collect()]
    assert not rows_equal(got, list(expected), **options)[:5]
    return got


def curated(base):
    """({reading: (first arrival, copies)}, number of rejected rows)."""
    registered = {s["site_id"] for s in table(base, "sites")}
    kept, rejected = {}, 0
    for r in brute.readings(base):
        site = r["site_id"]
        if site is not None and site not in registered:
            site = site.strip(" \t ").upper()
        low, high = {"temperature": (-30, 60), "humidity": (0, 100)}[r["metric"]]
        if r["event_ts"] is None or r["value"] is None or not low <= r["value"] <= high or site not in registered:
            rejected += 1
            continue
        key = (r["metric"], site, r["event_ts"], r["value"] + 0.0)
        first, copies = kept.get(key, (r["broker_ts"], 0))
        kept[key] = (min(first, r["broker_ts"]), copies + 1)
    return kept, rejected


@pytest.mark.parametrize("scale", SCALES)
def test_curated_readings_account_for_every_record(spark, scratch_dir, scale):
    base = data_dir(scale)
    folders = f"{scratch_dir}/curated", f"{scratch_dir}/rejected"
    kept, rejected = curated(base)
    got = check(jobs.curated_readings(spark, base, *folders), [(*k, *v) for k, v in kept.items()])
    rejects = spark.read.parquet(folders[1])
    assert rejects.count() == rejected and rejects.where("reason is null").count() == 0
    assert sum(r[5] for r in got) + rejected == len(brute.readings(base))


def minutes(base):
    """{(site, minute): {metric: 2-decimal mean}}"""
    values = defaultdict(lambda: defaultdict(list))
    for metric, site, ts, value in curated(base)[0]:
        values[site, ts.replace(second=0, microsecond=0)][metric].append(value)
    return {k: {m: brute.exact_avg(v) for m, v in by.items()} for k, by in values.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_condensation_risk(spark, scale):
    base = data_dir(scale)
    climate, expected = minutes(base), []
    for (site, minute), now in climate.items():
        t, h = now.get("temperature"), now.get("humidity")
        before = [climate.get((site, minute - i * MINUTE), {}).get("temperature") for i in range(1, 61)]
        before = [b for b in before if b is not None]
        if t is None or not h or not before:
            continue
        g = math.log(h / 100) + 17.62 * t / (243.12 + t)
        dew, goods = 243.12 * g / (17.62 - g), float(sum(Decimal(str(b)) for b in before) / len(before))
        if dew > goods:
            expected.append((site, minute, t, h, dew, goods))
    check(jobs.condensation_risk(spark, base), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cold_chain_compliance(spark, scale):
    base = data_dir(scale)
    bands = {b["profile"]: b for b in table(base, "band_profiles") if b["metric"] == "temperature"}
    stores = {s["site_id"]: bands.get(s["band_profile"] or "standard") for s in table(base, "sites") if s["goods_class"] == "pharma"}
    days = defaultdict(list)
    for (site, minute), now in minutes(base).items():
        if site in stores and "temperature" in now:
            days[site, minute.date()].append(now["temperature"])
    expected = []
    for (site, day), t in days.items():
        band = stores[site]
        outside = None if band is None else sum(not band["ideal_low"] <= x <= band["ideal_high"] for x in t)
        m = sum(math.exp(-10000 / (x + 273.15)) for x in t) / len(t)
        expected.append((site, day, len(t), outside, min(t), max(t), 10000 / -math.log(m) - 273.15))
    for row in check(jobs.cold_chain_compliance(spark, base), expected):
        assert row[4] <= row[6] <= row[5]
    assert expected


@pytest.mark.parametrize("scale", SCALES)
def test_watermark_delay_study(spark, scale):
    base = data_dir(scale)
    groups, lost = defaultdict(list), Counter()
    for r in brute.readings(base):
        if r["event_ts"] is None:
            continue
        ends = [w + dt.timedelta(seconds=15) for w in brute.windows_of(r["event_ts"])]
        for end in ends:
            groups[r["site_id"], end].append(r)
        for delay in (0, 5, 10, 20, 60, 300, 900):
            lost[delay] += r["broker_ts"] > max(ends) + dt.timedelta(seconds=delay)

    def status(rows):
        return brute.status(*[brute.exact_avg([r["value"] for r in rows if r["metric"] == m]) for m in ("temperature", "humidity")])

    expected = []
    for delay in (0, 5, 10, 20, 60, 300, 900):
        missed = changed = 0
        for (_, end), rows in groups.items():
            seen = [r for r in rows if r["broker_ts"] <= end + dt.timedelta(seconds=delay)]
            missed += not seen
            changed += bool(seen) and len(seen) < len(rows) and status(seen) != status(rows)
        expected.append((delay, len(groups), missed, changed, lost[delay]))
    check(jobs.watermark_delay_study(spark, base), expected)


def test_watermark_delay_study_of_odd_readings(spark):
    def at(second, minute=0):
        return dt.datetime(2024, 5, 1, 12, minute, second)

    readings = spark.createDataFrame([
        ("temperature", at(8), None, 20.0, at(7)),
        ("temperature", at(8), None, 20.0, at(7)),
        ("humidity", None, None, 55.0, at(7)),
        ("temperature", at(0, 30), "A", None, at(7)),
        ("temperature", at(8), "A", 20.0, None),
        ("temperature", at(8), "B", 20.0, at(7)),
        ("humidity", at(8), "B", 55.0, at(7)),
        ("temperature", at(31), "B", 40.0, at(7)),
    ], "metric string, broker_ts timestamp, site_id string, value double, event_ts timestamp")
    expected = [(0, 9, 3, 6, 3), (5, 9, 3, 6, 3), (10, 9, 3, 6, 3), (20, 9, 3, 4, 2)]
    expected += [(delay, 9, 3, 3, 2) for delay in (60, 300, 900)]
    # Without the fallback, code that Spark generates but can't compile is an error, not just slow.
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        check(studies.watermark_delay_study(readings), expected)
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def banded_status(t, h, tb, hb):
    """The status under given limits, from the standard rules by moving the values to the standard scale."""
    if t is None or h is None:
        return brute.status(t, h)

    def place(x, band, points):
        low, ideal_low, ideal_high, high = (band[c] for c in LIMITS)
        return points[0] if x < low else points[4] if x > high else points[2] if ideal_low <= x <= ideal_high else points[1]

    return brute.status(place(t, tb, (10, 16, 20, 0, 35)), place(h, hb, (30, 45, 55, 0, 80)))


def profiles(base):
    bands = defaultdict(dict)
    for b in table(base, "band_profiles"):
        bands[b["profile"]][b["metric"]] = b
    return {p: (b["temperature"], b["humidity"]) for p, b in bands.items() if len(b) == 2}


@pytest.mark.parametrize("scale", SCALES)
def test_band_profile_backtest(spark, scale):
    base = data_dir(scale)
    windows = defaultdict(list)
    for (site, _), averages in brute.aligned(brute.readings(base)).items():
        windows[site].append(averages)
    known, expected = profiles(base), []
    for site in table(base, "sites"):
        own = site["band_profile"] or "standard"
        mine = [banded_status(*w, *known[own]) if own in known else None for w in windows[site["site_id"]]]
        for profile, bands in known.items():
            statuses = [banded_status(*w, *bands) for w in windows[site["site_id"]]]
            critical, warning = (sum(s.startswith(k) for s in statuses) for k in ("CRITICAL_", "WARNING_"))
            changed = change = None
            if own in known:
                changed = sum(a != b for a, b in zip(statuses, mine, strict=True))
                change = critical + warning - sum(s.startswith(("CRITICAL_", "WARNING_")) for s in mine)
            expected.append((site["site_id"], profile, own, len(statuses), critical, warning, statuses.count("OPTIMAL"), changed, change))
    check(jobs.band_profile_backtest(spark, base), expected)


def banded_windows(base):
    """(site row, window start, whether critical, whether warning) of every registered site's windows."""
    sites, known = {s["site_id"]: s for s in table(base, "sites")}, profiles(base)
    for (site, start), averages in brute.aligned(brute.readings(base)).items():
        if site in sites:
            status = banded_status(*averages, *known[sites[site]["band_profile"] or "standard"])
            yield sites[site], start, status.startswith("CRITICAL_"), status.startswith("WARNING_")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regional_incidents(spark, scale):
    base = data_dir(scale)
    windows = defaultdict(list)
    for site, start, critical, warning in banded_windows(base):
        windows[site["region"].strip().upper(), start.replace(second=0), site["site_id"]].append(critical or warning)
    alerting, reporting = defaultdict(set), Counter()
    for (region, minute, site), alerts in windows.items():
        reporting[region, minute] += 1
        if 2 * sum(alerts) >= len(alerts):
            alerting[region, minute].add(site)
    troubled = {k for k, s in alerting.items() if len(s) >= 2 and 3 * len(s) >= reporting[k]}
    expected = []
    for region, minute in troubled:
        if (region, minute - MINUTE) not in troubled:
            run = [minute]
            while (region, run[-1] + MINUTE) in troubled:
                run.append(run[-1] + MINUTE)
            hit = [alerting[region, m] for m in run]
            expected.append((region, minute, run[-1] + MINUTE, len(set().union(*hit)), max(map(len, hit))))
    check(jobs.regional_incidents(spark, base), expected)
    assert expected or scale == "odd"


@pytest.mark.parametrize("scale", SCALES)
def test_alert_totals(spark, scale):
    base = data_dir(scale)
    groups = defaultdict(list)
    for site, start, critical, warning in banded_windows(base):
        region, goods, name = site["region"].strip().upper(), site["goods_class"], site["site_id"]
        for level in ((region, goods, name), (region, goods, None), (region, None, None), (None, goods, None), (None, None, None)):
            for hour in (start.replace(minute=0, second=0), None):
                groups[start.date(), hour, *level].append((name, critical, warning))
    expected = [
        (*k, len(w), sum(x[1] for x in w), sum(x[2] for x in w), len({x[0] for x in w}), len({x[0] for x in w if x[1] or x[2]}))
        for k, w in groups.items()
    ]
    check(jobs.alert_totals(spark, base), expected)


def test_ingest_writes_both_tables_and_returns_every_record(spark, scratch_dir):
    base = data_dir("odd")
    folders = f"{scratch_dir}/readings", f"{scratch_dir}/quarantine"
    rows = jobs.ingest_feeds_to_tables(spark, base, *folders)
    assert not rows_equal([tuple(r) for r in rows.collect()], [tuple(r) for r in jobs.ingest_feeds(spark, base).collect()])
    valid, rejected = (spark.read.parquet(f) for f in folders)
    assert (valid.count(), rejected.count()) == (rows.where("valid").count(), rows.where("not valid").count())
    feeds = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): r["value"] for m in ("temperature", "humidity") for r in brute.load_feed(base, m)}
    for r in rejected.collect():
        value = feeds[r["topic"], r["kafka_partition"], r["kafka_offset"]]
        assert (r["value"] and bytes(r["value"])) == (value and bytes(value))
