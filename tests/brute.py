"""Plain-Python versions of the core computations, used as test oracles.

They read the same Parquet tables with pyarrow and compute results row by row
with the standard library, independently of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

VALUE_FIELD = {"temperature": "suhu_val", "humidity": "kelembaban_val"}
ISO = re.compile(
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$"
)
UTC = dt.timezone.utc


def load_feed(base: str, metric: str) -> list[dict]:
    t = pq.read_table(f"{base}/{metric}_feed.parquet").to_pylist()
    for r in t:
        r["metric"] = metric
    return t


def decode(raw: bytes | None, metric: str):
    """(is_object, site_raw, value, timestamp_text) of one payload."""
    if raw is None:
        return False, None, None, None
    try:
        text = raw.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return False, None, None, None
    if not isinstance(obj, dict):
        return False, None, None, None

    def as_text(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return json.dumps(v)
        return None

    site = as_text(obj.get("id_lokasi"))
    v = obj.get(VALUE_FIELD[metric])
    value = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    ts = as_text(obj.get("timestamp_event"))
    return True, site, value, ts


def parse_ts(text):
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    try:
        t = dt.datetime(
            int(y), int(mo or 1), int(d or 1), int(hh or 0), int(mi or 0), int(ss or 0),
            int((frac or "0").ljust(6, "0")), tzinfo=UTC,
        )
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        t = t - sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
    return t


def readings(base: str) -> list[dict]:
    out = []
    for metric in ("temperature", "humidity"):
        for r in load_feed(base, metric):
            ok, site, value, ts = decode(r["value"], metric)
            if value is not None and not math.isfinite(value):
                value = None
            out.append({
                "metric": metric, "kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"],
                "broker_ts": r["broker_ts"], "site_id": site, "value": value, "event_ts": parse_ts(ts),
                "is_object": ok,
            })
    return out


def exact_avg(values: list[float]):
    vals = [Decimal(repr(v)).quantize(Decimal("0.000001"), ROUND_HALF_UP) for v in values if v is not None]
    if not vals:
        return None
    return float((sum(vals) / Decimal(len(vals))).quantize(Decimal("0.01"), ROUND_HALF_UP))


def windows_of(ts: dt.datetime, size=15, slide=5):
    sec = ts.timestamp()
    last = math.floor(sec / slide) * slide
    starts = []
    s = last
    while s > sec - size:
        starts.append(s)
        s -= slide
    return [dt.datetime.fromtimestamp(s, UTC) for s in starts]


def aligned(rows: list[dict], size=15, slide=5):
    groups = defaultdict(lambda: {"temperature": [], "humidity": []})
    for r in rows:
        if r["event_ts"] is None:
            continue
        for w in windows_of(r["event_ts"], size, slide):
            groups[(r["site_id"], w)][r["metric"]].append(r["value"])
    out = {}
    for (site, w), g in groups.items():
        out[(site, w)] = (exact_avg(g["temperature"]), exact_avg(g["humidity"]))
    return out


def status(t, h):
    if t is None and h is None:
        return "NO_DATA"
    if t is None:
        return "TEMPERATURE_MISSING"
    if h is None:
        return "HUMIDITY_MISSING"
    if t > 30 and h > 75:
        return "CRITICAL_HOT_HUMID"
    if t < 15 and h < 40:
        return "CRITICAL_COLD_DRY"
    if t > 30:
        return "WARNING_HOT"
    if t < 15:
        return "WARNING_COLD"
    if h > 75:
        return "WARNING_HUMID"
    if h < 40:
        return "WARNING_DRY"
    if 18 <= t <= 25 and 50 <= h <= 65:
        return "OPTIMAL"
    return "NEEDS_ATTENTION"
