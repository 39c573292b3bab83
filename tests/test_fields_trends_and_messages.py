"""Field inventory, early warnings and alert messages against plain Python."""

import datetime as dt
import json
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hygrotherm.config import METRICS
from hygrotherm.operators.readings import payload_fields
from hygrotherm.plans import jobs
from hygrotherm.plans.backfill import STATUS_COLUMNS
from hygrotherm.streaming.notifications import COUNTS_ROWS, STORE, start_alert_notifications
from tests import brute
from tests.compare import rows_equal
from tests.conftest import data_dir
from tests.test_curated_and_studies import MINUTE, check, minutes, table

class Pairs(list):
    """A JSON object as its fields in order, repeated names included."""


TYPES = {Pairs: "object", str: "string", bool: "boolean", int: "number", float: "number", list: "array", type(None): "null"}


def expected_fields(records):
    """``records`` are (metric, payload bytes, arrival)."""
    found = defaultdict(list)
    for metric, raw, arrival in records:
        is_object, site, _, _ = brute.decode(raw, metric)
        if is_object:
            for field, kind in {(k, TYPES[type(v)]) for k, v in json.loads(raw, object_pairs_hook=Pairs)}:
                found[metric, field, kind].append((site, arrival))
    out = []
    for (metric, field, kind), seen in found.items():
        expected = (field in ("id_lokasi", "timestamp_event") and kind in ("string", "null")) or (
            field == brute.VALUE_FIELD[metric] and kind in ("number", "null")
        )
        times = [t for _, t in seen]
        out.append((metric, field, kind, expected, len(seen), len({s for s, _ in seen} - {None}), min(times), max(times)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payload_fields(spark, scale):
    base = data_dir(scale)
    records = [(m.name, r["value"], r["broker_ts"]) for m in METRICS for r in brute.load_feed(base, m.name)]
    check(jobs.payload_fields(spark, base), expected_fields(records))


def test_payload_fields_of_unusual_objects(spark):
    """Payloads made up for this test."""
    payloads = [
        '{"suhu_val": NaN, "id_lokasi": "A"}', '{"suhu_val": 1e400}', '{"x": 123456789012345678901234567890123456789012}',
        '{"a": 1, "a": 2, "a": "t", "id_lokasi": "A"}', '{ "\\u0061" :[1, {"b": 2}], "A": {"k": []}, " a": true, "": null}',
        '{"note": "NULL"}', "[1]", "{}", "", None, '{"a": 1} {"b": 2}', '{"a": "{"}',
    ]
    now = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    rows = [("temperature", None if p is None else p.encode(), now + i * MINUTE) for i, p in enumerate(payloads)]
    table_ = spark.createDataFrame(rows, "metric string, value binary, broker_ts timestamp")
    got = [tuple(r) for r in payload_fields(table_).collect()]
    expected = [(*r[:6], *(t.replace(tzinfo=None) for t in r[6:])) for r in expected_fields(rows)]
    assert not rows_equal(got, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breach_early_warnings(spark, scale):
    base = data_dir(scale)
    limits = {(b["profile"], b["metric"]): (b["critical_low"], b["critical_high"]) for b in table(base, "band_profiles")}
    profile = {s["site_id"]: s["band_profile"] or "standard" for s in table(base, "sites")}
    series = {(m, *k): v for k, by in minutes(base).items() for m, v in by.items()}
    expected = []
    for (metric, site, minute), value in series.items():
        low, high = limits.get((profile[site], metric), (None, None))
        points = [(-i, series.get((metric, site, minute - i * MINUTE))) for i in range(10)]
        points = [(x, Fraction(str(y))) for x, y in points if y is not None]
        if low is None or len(points) < 5 or not low <= value <= high:
            continue
        mx, my = (Fraction(sum(p[i] for p in points)) / len(points) for i in (0, 1))
        slope = sum((x - mx) * (y - my) for x, y in points) / sum((x - mx) ** 2 for x, _ in points)
        ahead = float(my + slope * (15 - mx))
        side = "low" if ahead < low - 1e-6 else "high" if ahead > high + 1e-6 else None
        if side:
            later = [(minute + i * MINUTE, series.get((metric, site, minute + i * MINUTE))) for i in range(1, 16)]
            hits = [t for t, v in later if v is not None and (v < low if side == "low" else v > high)]
            expected.append((metric, site, minute, value, ahead, side, hits[0] if hits else None))
    assert expected or scale == "odd"
    check(jobs.breach_early_warnings(spark, base), expected)


def expected_messages(statuses, pause):
    out, sent, held = [], defaultdict(list), defaultdict(int)
    for row in sorted(statuses, key=lambda r: r[1]):
        site, start, status = row[0], row[1], row[5]
        if not status.startswith(("CRITICAL_", "WARNING_")):
            continue
        recent = [s for t, s in sent[site] if start - t < pause]
        if not recent or (status.startswith("CRITICAL_") and not any(s.startswith("CRITICAL_") for s in recent)):
            out.append((*row, held.pop(site, 0)))
            sent[site].append((start, status))
        else:
            held[site] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_over_a_restart(spark, scratch_dir, scale):
    """Statuses arrive in three parts over one checkpoint; the second run finds nothing new."""
    statuses = jobs.status_backfill(spark, data_dir(scale)).select(*STATUS_COLUMNS).toArrow()
    rows = [tuple(r.values()) for r in statuses.to_pylist()]
    starts = sorted({r[1] for r in rows})
    cuts = [starts[0], starts[len(starts) // 3], starts[len(starts) // 3], starts[len(starts) // 2], starts[-1] + MINUTE]
    schema = jobs.status_backfill(spark, data_dir(scale)).schema
    arrived = f"{scratch_dir}/statuses"
    spark.createDataFrame([], schema).write.parquet(arrived)
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = [r for r in statuses.to_pylist() if a <= r["window_start"] < b]
        if part:
            pq.write_table(pa.Table.from_pylist(part, statuses.schema), f"{arrived}/part-{i}.parquet")
        start_alert_notifications(
            spark.readStream.schema(schema).parquet(arrived), checkpoint=f"{scratch_dir}/checkpoint",
            folder=f"{scratch_dir}/messages", trigger={"availableNow": True},
        ).awaitTermination()
    messages = spark.read.parquet(f"{scratch_dir}/messages")
    expected = expected_messages(rows, 15 * MINUTE)
    assert expected
    check(messages, expected)
    assert messages.agg(F.sum(F.col("held_back") + 1)).first()[0] <= len(rows)


def test_messages_keep_no_row_counts_unless_asked(spark, scratch_dir):
    """A stream stopped while it counted its state's rows goes on without; the session's settings stay."""
    base = data_dir("sf0.001")
    statuses = jobs.status_backfill(spark, base)
    rows = [tuple(r) for r in statuses.select(*STATUS_COLUMNS).collect()]
    middle = sorted(r[1] for r in rows)[len(rows) // 2]
    store, arrived, counts = spark.conf.get(STORE), f"{scratch_dir}/statuses", []
    for asked, part in (("true", F.col("window_start") < middle), (None, F.col("window_start") >= middle)):
        statuses.where(part).coalesce(1).write.mode("append").parquet(arrived)
        if asked:
            spark.conf.set(COUNTS_ROWS, asked)
        try:
            query = start_alert_notifications(
                spark.readStream.schema(statuses.schema).parquet(arrived), checkpoint=f"{scratch_dir}/checkpoint",
                folder=f"{scratch_dir}/messages", trigger={"availableNow": True},
            )
            assert spark.conf.get(COUNTS_ROWS, None) == asked and spark.conf.get(STORE) == store
        finally:
            spark.conf.unset(COUNTS_ROWS)
        query.awaitTermination()
        counts.append(max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]))
    assert counts[0] > 0 and counts[1] <= 0
    check(spark.read.parquet(f"{scratch_dir}/messages"), expected_messages(rows, 15 * MINUTE))
