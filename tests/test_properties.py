"""Property-based checks: generated readings through the window chain, and the payload codec."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from hygrotherm.operators.readings import normalize_readings
from hygrotherm.plans.backfill import site_window_status
from tests import brute

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
READING_SCHEMA = (
    "metric string, kafka_partition int, kafka_offset bigint, broker_ts timestamp, "
    "site_id string, value double, event_ts timestamp"
)


def _u(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


# Values with up to six decimals, values ending in 5 at the third decimal
# (rounding ties of the 2-decimal average), and NULLs.
values = st.one_of(
    st.none(),
    st.integers(-20_000_000, 90_000_000).map(lambda n: n / 1_000_000),
    st.integers(-20_000, 90_000).map(lambda n: n / 1000),
)
readings = st.lists(
    st.tuples(
        st.sampled_from(["temperature", "humidity"]),
        st.sampled_from(["a", "b", None]),
        values,
        st.integers(0, 60_000_000),  # event time offset in microseconds
        st.booleans(),               # delivered twice
    ),
    max_size=25,
)


@settings(max_examples=25, deadline=None)
@given(readings)
def test_window_statuses_match_direct_computation(spark, rows):
    recs = []
    for i, (metric, site, value, off_us, twice) in enumerate(rows):
        ts = T0 + dt.timedelta(microseconds=off_us)
        rec = {"metric": metric, "kafka_partition": 0, "kafka_offset": i, "broker_ts": ts,
               "site_id": site, "value": value, "event_ts": ts}
        recs.extend([rec, rec] if twice else [rec])
    df = spark.createDataFrame([tuple(r.values()) for r in recs], READING_SCHEMA)
    got = {(r.site_id, _u(r.window_start)): (r.temperature_avg, r.humidity_avg, r.status)
           for r in site_window_status(df).collect()}
    want = {k: (t, h, brute.status(t, h)) for k, (t, h) in brute.aligned(recs).items()}
    assert got == want


sites = st.text(max_size=12) | st.sampled_from(["true", "false", "{x}", "[1]", "12", " WH 1 ", '"q"'])
codec_rows = st.lists(
    st.tuples(
        st.sampled_from(["temperature", "humidity"]),
        sites,
        st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
        st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2200, 1, 1)),
    ),
    min_size=1, max_size=20,
)


# Event times in whole and half seconds over two minutes, so sessions and gaps
# straddle the 10-second buckets used below in every way.
timed = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 240), st.booleans()),
    min_size=1, max_size=30,
)


def _frame(spark, rows):
    recs = []
    for i, (site, half_s, twice) in enumerate(rows):
        ts = T0 + dt.timedelta(seconds=half_s / 2)
        rec = ("temperature", 0, i, ts, site, 20.0, ts)
        recs.extend([rec, rec] if twice else [rec])
    return recs, spark.createDataFrame(recs, READING_SCHEMA)


# Readings of two sites with values drawn from two levels (and NULL), so runs
# of identical values form and break across bucket edges.
valued = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 240), st.sampled_from([1.0, 2.0, None])),
    min_size=1, max_size=40,
)


def _valued_frame(spark, rows):
    recs = [("temperature", 0, i, T0 + dt.timedelta(seconds=h / 2), site, v, T0 + dt.timedelta(seconds=h / 2))
            for i, (site, h, v) in enumerate(rows)]
    return recs, spark.createDataFrame(recs, READING_SCHEMA)


# Temperature and humidity readings of two sites (and NULL) at half seconds;
# humidity values are distinct, so a wrong pick is visible.
mixed = st.lists(
    st.tuples(st.sampled_from(["temperature", "humidity"]), st.sampled_from(["a", "b", None]), st.integers(0, 160)),
    min_size=1, max_size=40,
)


def _mixed_frame(spark, rows):
    recs = [(m, 0, i, T0 + dt.timedelta(seconds=h / 2), site, float(i), T0 + dt.timedelta(seconds=h / 2))
            for i, (m, site, h) in enumerate(rows)]
    return recs, spark.createDataFrame(recs, READING_SCHEMA)


@settings(max_examples=20, deadline=None)
@given(mixed)
def test_temporal_joins_across_bucket_edges(spark, rows):
    from hygrotherm.operators.joins import asof_humidity_join, interval_pairing

    recs, df = _mixed_frame(spark, rows)
    hum = [r for r in recs if r[0] == "humidity" and r[4] is not None]
    temps = [r for r in recs if r[0] == "temperature"]
    asof_want, pair_want = {}, {}
    for t in temps:
        before = [h for h in hum if h[4] == t[4] and t[6] - dt.timedelta(seconds=5) <= h[6] <= t[6]]
        best = min(before, key=lambda h: (-h[6].timestamp(), h[1], h[2]), default=None)
        asof_want[t[2]] = None if best is None else (best[6], best[5])
        if t[4] is not None:
            near = [h for h in hum if h[4] == t[4] and abs((h[6] - t[6]).total_seconds()) <= 3]
            nb = min(near, key=lambda h: (abs((h[6] - t[6]).total_seconds()), h[6], h[1], h[2]), default=None)
            pair_want[t[2]] = None if nb is None else (nb[6], nb[5])
    asof = {r.kafka_offset: None if r.humidity_ts is None else (_u(r.humidity_ts), r.humidity_value)
            for r in asof_humidity_join(df, tolerance_s=5, bucket_s=10).collect()}
    pairs = {r.kafka_offset: None if r.humidity_ts is None else (_u(r.humidity_ts), r.humidity_value)
             for r in interval_pairing(df, within_s=3.0, bucket_s=10).collect()}
    assert asof == asof_want
    assert pairs == pair_want


STATUSES = ["OPTIMAL", "NEEDS_ATTENTION", "WARNING_HOT", "WARNING_DRY", "CRITICAL_HOT_HUMID", "TEMPERATURE_MISSING"]
status_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 48), st.sampled_from(STATUSES),
              st.integers(0, 400), st.integers(0, 900)),
    max_size=60,
)
check_rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 520), st.booleans()),
                      min_size=1, max_size=12)


@settings(max_examples=20, deadline=None)
@given(status_rows, check_rows)
def test_look_back_summaries_match_direct_computation(spark, statuses, checks):
    from hygrotherm.operators.joins import check_conditions_before

    alerts = {"WARNING_HOT", "WARNING_DRY", "CRITICAL_HOT_HUMID"}
    by_key = {}
    for site, slot, status, t, h in statuses:
        start = T0 + dt.timedelta(seconds=5 * slot)
        t_avg = None if status == "TEMPERATURE_MISSING" else t / 10
        by_key[(site, start)] = (site, start, start + dt.timedelta(seconds=15), t_avg, h / 10, status)
    rows = list(by_key.values())
    s_df = spark.createDataFrame(rows, "site_id string, window_start timestamp, window_end timestamp, "
                                       "temperature_avg double, humidity_avg double, status string")
    c_rows = [(i, site, spoiled, T0 + dt.timedelta(seconds=h / 2)) for i, (site, h, spoiled) in enumerate(checks)]
    c_df = spark.createDataFrame(c_rows, "check_id bigint, site_id string, spoiled boolean, checked_at timestamp")
    got = {r.check_id: (r.window_count, r.alert_windows, r.critical_windows, r.max_temperature_avg, r.max_humidity_avg)
           for r in check_conditions_before(c_df, s_df, lookback_s=60, block_s=10).collect()}
    want = {}
    for i, site, _, at in c_rows:
        ws = [r for r in rows if r[0] == site and r[1] >= at - dt.timedelta(seconds=60) and r[2] <= at]
        ts = [r[3] for r in ws if r[3] is not None]
        want[i] = (len(ws), sum(r[5] in alerts for r in ws), sum(r[5] == "CRITICAL_HOT_HUMID" for r in ws),
                   max(ts) if ts else None, max((r[4] for r in ws), default=None))
    assert got == want


# Batches of statuses over three days; a key may recur in later batches.
batches = st.lists(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 2), st.integers(0, 3),
                       st.sampled_from(["OPTIMAL", "WARNING_HOT", "NO_DATA"])), min_size=1, max_size=6),
    min_size=1, max_size=3,
)


@settings(max_examples=8, deadline=None)
@given(batches)
def test_successive_merges_equal_an_upsert(spark, batches):
    import tempfile

    from hygrotherm.sources.status_table import merge_statuses

    table = tempfile.mkdtemp(prefix="merge-prop-") + "/statuses"
    schema = ("site_id string, window_start timestamp, window_end timestamp, "
              "temperature_avg double, humidity_avg double, status string")
    model = {}
    for batch in batches:
        rows = {}
        for site, day, slot, status in batch:
            start = T0 + dt.timedelta(days=day, seconds=5 * slot)
            rows[(site, start)] = (site, start, start + dt.timedelta(seconds=15), 20.0, 55.0, status)
        got = merge_statuses(spark, table, spark.createDataFrame(list(rows.values()), schema))
        model.update(rows)
        assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(
            ((s, _u(w).replace(tzinfo=None), e.replace(tzinfo=None), t, h, st_) for s, w, e, t, h, st_ in model.values()),
            key=repr,
        )


# Arrivals of both topics that often share broker time, partition and offset;
# (topic, partition, offset) stays unique within a topic, as in a real log.
arrivals = st.lists(
    st.tuples(st.sampled_from(["temperature", "humidity"]), st.integers(0, 6), st.integers(0, 1),
              st.integers(0, 4), st.integers(0, 120)),
    min_size=1, max_size=30,
)


# Groups of very different sizes (one usually dominates), tied and NULL values.
ranked = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "x", None]), st.one_of(st.none(), st.integers(-5, 20))),
    min_size=1, max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(ranked)
def test_nearest_rank_percentiles(spark, rows):
    import math

    from hygrotherm.functions.quantiles import nearest_rank

    df = spark.createDataFrame([(g, None if v is None else float(v)) for g, v in rows], "g string, v double")
    probs = {"p10": 0.1, "p50": 0.5, "p99": 0.99, "p100": 1.0}
    got = {r.g: tuple(getattr(r, k) for k in probs) for r in nearest_rank(df, ["g"], "v", probs, partitions=4).collect()}
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(float(v))
    want = {}
    for g, vs in by.items():
        vs.sort()
        want[g] = tuple(vs[max(1, math.ceil(len(vs) * p - 1e-12)) - 1] for p in probs.values())
    assert got == want


# Readings of both metrics at whole seconds within two minutes around a UTC
# midnight, including a site missing from the registry.
around_midnight = st.lists(
    st.tuples(st.sampled_from(["temperature", "humidity"]), st.sampled_from(["a", "b", "zz"]),
              st.integers(-60, 60), st.sampled_from([1.0, None])),
    min_size=1, max_size=25,
)


@settings(max_examples=20, deadline=None)
@given(around_midnight)
def test_uptime_matches_second_by_second_coverage(spark, rows):
    from hygrotherm.operators.quality import site_uptime_daily

    midnight = dt.datetime(2024, 3, 2, tzinfo=UTC)
    recs = [(m, 0, i, midnight + dt.timedelta(seconds=s), site, v, midnight + dt.timedelta(seconds=s))
            for i, (m, site, s, v) in enumerate(rows)]
    df = spark.createDataFrame(recs, READING_SCHEMA)
    sites = spark.createDataFrame([("a",), ("b",)], "site_id string")
    got = {(r.site_id, r.day): (r.temperature_up_s, r.humidity_up_s, r.both_up_s)
           for r in site_uptime_daily(df, sites, gap_s=30.0).collect()}
    # A metric is up during second [t, t + 1) when it has a usable reading in
    # (t - 30, t]; sessions end 30 s after their last reading.
    times = {}
    for m, site, s, v in rows:
        if v is not None and site in ("a", "b"):
            times.setdefault((site, m), set()).add(s)
    want = {}
    for site in ("a", "b"):
        for sec in range(-60, 91):
            up = [any(sec - 30 < x <= sec for x in times.get((site, m), ())) for m in ("temperature", "humidity")]
            if any(up):
                day = (midnight + dt.timedelta(seconds=sec)).date()
                t, h, b = want.get((site, day), (0.0, 0.0, 0.0))
                want[(site, day)] = (t + up[0], h + up[1], b + (up[0] and up[1]))
    assert got == want


episode_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40),
              st.sampled_from(["OPTIMAL", "WARNING_HOT", "WARNING_DRY", "CRITICAL_COLD_DRY", "NEEDS_ATTENTION"])),
    max_size=50,
)


@settings(max_examples=20, deadline=None)
@given(episode_rows)
def test_episodes_and_transitions(spark, rows):
    from hygrotherm.config import ALERT_STATUSES, CRITICAL_STATUSES
    from hygrotherm.operators.series import alert_episodes, status_transitions

    by_key = {}
    for site, slot, status in rows:
        start = T0 + dt.timedelta(seconds=5 * slot)
        by_key[(site, start)] = (site, start, start + dt.timedelta(seconds=15), 20.0, 55.0, status)
    recs = sorted(by_key.values(), key=lambda r: (r[0], r[1]))
    df = spark.createDataFrame(recs, "site_id string, window_start timestamp, window_end timestamp, "
                                     "temperature_avg double, humidity_avg double, status string")
    want_ep, want_tr = [], []
    for site in ("a", "b"):
        ws = [r for r in recs if r[0] == site]
        for prev, cur in zip(ws, ws[1:]):
            if cur[5] != prev[5]:
                want_tr.append((site, cur[1], prev[1], prev[5], cur[5]))
        alerts = [r for r in ws if r[5] in ALERT_STATUSES]
        run = []
        for r in alerts + [None]:
            if run and (r is None or r[1] - run[-1][1] != dt.timedelta(seconds=5)):
                worst = min(run, key=lambda x: ALERT_STATUSES.index(x[5]))[5]
                want_ep.append((site, run[0][1], run[-1][2], len(run), worst,
                                sum(x[5] in CRITICAL_STATUSES for x in run)))
                run = []
            if r is not None:
                run.append(r)
    got_ep = [(r.site_id, _u(r.first_window_start), _u(r.last_window_end), r.window_count, r.worst_status,
               r.critical_count) for r in alert_episodes(df).collect()]
    got_tr = [(r.site_id, _u(r.window_start), _u(r.previous_window_start), r.previous_status, r.status)
              for r in status_transitions(df).collect()]
    assert sorted(got_ep) == sorted(want_ep)
    assert sorted(got_tr) == sorted(want_tr)
