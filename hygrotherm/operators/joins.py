"""Temporal joins: as-of, nearest-within-interval, and look-back summaries.

None of them pairs every row with every candidate.  Both sides are unioned
and sorted per (site, time bucket); a running ``last``/``first`` picks the
match while scanning.  The one candidate that may lie in a neighbouring
bucket (the latest of the previous bucket, the earliest of the next) is
carried over as a single summary row, so buckets need no other overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hygrotherm.config import DEFAULT_WINDOW
from hygrotherm.functions.rules import is_alert, is_critical
from hygrotherm.functions.timeparse import bucket_of, seconds_between

_H_FIELDS = ["h_ts", "h_p", "h_o", "h_v"]


def _sides(readings: DataFrame, bucket_s: int, require_site: bool):
    t = readings.where((F.col("metric") == "temperature") & F.col("event_ts").isNotNull())
    if require_site:
        t = t.where(F.col("site_id").isNotNull())
    t = t.select(
        "site_id", "kafka_partition", "kafka_offset", "event_ts", F.col("value").alias("temperature_value"),
        bucket_of(F.col("event_ts"), bucket_s).alias("b"),
    )
    h = readings.where(
        (F.col("metric") == "humidity") & F.col("event_ts").isNotNull() & F.col("site_id").isNotNull()
    ).select(
        "site_id", F.col("event_ts").alias("h_ts"), F.col("kafka_partition").alias("h_p"),
        F.col("kafka_offset").alias("h_o"), F.col("value").alias("h_v"),
        bucket_of(F.col("event_ts"), bucket_s).alias("b"),
    )
    return t, h


def _latest_per_bucket(h: DataFrame, shift: int) -> DataFrame:
    """Per (site, bucket): the latest humidity row (ties: smallest partition, offset), moved ``shift`` buckets."""
    best = h.groupBy("site_id", "b").agg(
        F.max(F.struct("h_ts", (-F.col("h_p")).alias("np"), (-F.col("h_o")).alias("no"), "h_v")).alias("m")
    )
    return best.select(
        "site_id", (F.col("b") + shift).alias("b"), F.col("m.h_ts").alias("h_ts"),
        (-F.col("m.np")).alias("h_p"), (-F.col("m.no")).alias("h_o"), F.col("m.h_v").alias("h_v"),
    )


def _earliest_per_bucket(h: DataFrame, shift: int) -> DataFrame:
    best = h.groupBy("site_id", "b").agg(F.min(F.struct("h_ts", "h_p", "h_o", "h_v")).alias("m"))
    return best.select(
        "site_id", (F.col("b") + shift).alias("b"),
        *[F.col(f"m.{c}").alias(c) for c in _H_FIELDS],
    )


def _scan_rows(t: DataFrame, h_rows: DataFrame) -> DataFrame:
    """Union of temperature rows (kind 1) and humidity candidates (kind 0) with a common time key."""
    tt = t.select(
        "site_id", "b", F.col("event_ts").alias("ts"), F.lit(1).alias("kind"),
        "kafka_partition", "kafka_offset", "event_ts", "temperature_value",
        *[F.lit(None).cast(tp).alias(c) for c, tp in zip(_H_FIELDS, ["timestamp", "int", "bigint", "double"])],
    )
    hh = h_rows.select(
        "site_id", "b", F.col("h_ts").alias("ts"), F.lit(0).alias("kind"),
        F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
        F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("double").alias("temperature_value"),
        *_H_FIELDS,
    )
    return tt.unionByName(hh)


def _preceding(u: DataFrame) -> DataFrame:
    """For each temperature row, the latest humidity at or before it (ties: smallest partition, offset)."""
    w = (
        Window.partitionBy("site_id", "b")
        .orderBy("ts", "kind", F.col("h_p").desc(), F.col("h_o").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cand = F.when(F.col("kind") == 0, F.struct(*_H_FIELDS))
    return u.withColumn("prev", F.last(cand, ignorenulls=True).over(w))


def asof_humidity_join(readings: DataFrame, tolerance_s: int = 60, bucket_s: int = 60) -> DataFrame:
    """Each temperature reading with the latest same-site humidity reading at most ``tolerance_s`` earlier.

    Among humidity readings sharing that time the smallest partition, then
    offset, wins.  NULL sites never match.  ``bucket_s`` must be at least
    ``tolerance_s``, so a match lies in the same or the previous bucket.
    """
    if bucket_s < tolerance_s:
        raise ValueError("bucket_s must be at least tolerance_s")
    t, h = _sides(readings, bucket_s, require_site=False)
    u = _preceding(_scan_rows(t, h.unionByName(_latest_per_bucket(h, 1))))
    ok = F.col("prev.h_ts") >= F.col("event_ts") - F.make_dt_interval(secs=F.lit(tolerance_s))
    return u.where(F.col("kind") == 1).select(
        "kafka_partition", "kafka_offset", "site_id", "event_ts", "temperature_value",
        F.when(ok, F.col("prev.h_ts")).alias("humidity_ts"),
        F.when(ok, F.col("prev.h_v")).alias("humidity_value"),
    )


def interval_pairing(readings: DataFrame, within_s: float = 5.0, bucket_s: int = 60) -> DataFrame:
    """Each temperature reading with the nearest same-site humidity reading within ``within_s``.

    Ties go to the earlier humidity reading, then the smallest partition and
    offset.  The nearest candidate is the better of the latest humidity at or
    before the reading and the earliest strictly after it.
    """
    if within_s > bucket_s:
        raise ValueError("within_s must not exceed bucket_s: candidates come from neighbouring buckets only")
    t, h = _sides(readings, bucket_s, require_site=True)
    u = _scan_rows(t, h.unionByName(_latest_per_bucket(h, 1)).unionByName(_earliest_per_bucket(h, -1)))
    u = _preceding(u)
    wn = (
        Window.partitionBy("site_id", "b")
        .orderBy(F.col("ts").desc(), F.col("kind").desc(), F.col("h_p").desc(), F.col("h_o").desc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    u = u.withColumn("next", F.last(F.when(F.col("kind") == 0, F.struct(*_H_FIELDS)), ignorenulls=True).over(wn))
    t_rows = u.where(F.col("kind") == 1)
    d_prev = seconds_between(F.col("event_ts"), F.col("prev.h_ts"))
    d_next = seconds_between(F.col("next.h_ts"), F.col("event_ts"))
    prev_ok = F.coalesce(d_prev <= within_s, F.lit(False))
    next_ok = F.coalesce((d_next <= within_s) & (F.col("next.h_ts") > F.col("event_ts")), F.lit(False))
    pick = F.when(prev_ok & (~next_ok | (d_prev <= d_next)), F.col("prev")).when(next_ok, F.col("next"))
    t_rows = t_rows.withColumn("m", pick)
    return t_rows.select(
        "kafka_partition", "kafka_offset", "site_id",
        F.col("event_ts").alias("temperature_ts"), "temperature_value",
        F.col("m.h_ts").alias("humidity_ts"), F.col("m.h_v").alias("humidity_value"),
        seconds_between(F.col("m.h_ts"), F.col("event_ts")).alias("lag_s"),
    )


def check_conditions_before(checks: DataFrame, statuses: DataFrame, lookback_s: int = 3600,
                            window_size_s: int = DEFAULT_WINDOW.size_s, block_s: int = 300) -> DataFrame:
    """For each inspection, its site's window statuses wholly inside the hour before it.

    A window counts when window_start >= checked_at - lookback and
    window_end <= checked_at, i.e. its start lies in [a, b] with
    a = checked_at - lookback and b = checked_at - window size.  Each site's
    windows are cut into blocks of ``block_s``; [a, b] is the tail of a's
    block, the whole blocks in between and the head of b's block.

    Heads and tails are running aggregates inside one (site, block)
    partition: the windows and both probes of every check go through one
    shuffle, and an ascending and a descending frame are evaluated over it.
    Whole blocks come from a per-block table (partially aggregated before
    its shuffle) with frames over each site's blocks, whose number is
    bounded by the time span, not by the reading or check volume; each
    check joins the row of its block.  The three partial
    summaries of a check are combined by one aggregate on check_id, so the
    cost is linear in windows plus checks and no check-window pairs are
    formed.
    """
    us = 1_000_000
    span_us = (lookback_s - window_size_s) * us
    block_us = block_s * us
    gap = span_us // block_us  # b's block minus a's block is gap or gap + 1
    if gap < 2:
        raise ValueError("block_s must be at most half of lookback_s - window_size_s")

    def blk(k):
        return F.floor(k / F.lit(block_us)).cast("long")

    def no(t):
        return F.lit(None).cast(t)

    s = statuses.where(F.col("site_id").isNotNull()).select(
        "site_id", F.unix_micros(F.col("window_start")).alias("k"),
        F.lit(1).alias("n"),
        F.when(is_alert(F.col("status")), 1).otherwise(0).alias("a"),
        F.when(is_critical(F.col("status")), 1).otherwise(0).alias("c"),
        F.col("temperature_avg").alias("t"), F.col("humidity_avg").alias("h"),
    ).withColumn("blk", blk(F.col("k")))

    c = checks.select("check_id", "site_id", "spoiled",
                      (F.unix_micros(F.col("checked_at")) - F.lit(window_size_s * us)).alias("hi"))
    c = c.withColumn("lo", F.col("hi") - F.lit(span_us))

    # role 0: a window; role 1: probe at b (head of its block); role 2: probe at a (tail).
    windows_rows = s.select(
        "site_id", "k", "blk", "n", "a", "c", "t", "h",
        F.lit(0).alias("role"), no("bigint").alias("check_id"), no("boolean").alias("spoiled"),
    )

    def probes(key: str, role: int) -> DataFrame:
        return c.select(
            "site_id", F.col(key).alias("k"), blk(F.col(key)).alias("blk"),
            no("int").alias("n"), no("int").alias("a"), no("int").alias("c"),
            no("double").alias("t"), no("double").alias("h"),
            F.lit(role).alias("role"), "check_id", "spoiled",
        )

    u = windows_rows.unionByName(probes("hi", 1)).unionByName(probes("lo", 2))
    part = Window.partitionBy("site_id", "blk")
    up = part.orderBy("k").rangeBetween(Window.unboundedPreceding, 0)
    # Reverse order keeps the tail's frame growing from the block's end.
    down = part.orderBy(F.col("k").desc()).rangeBetween(Window.unboundedPreceding, 0)

    def edge(x, agg):
        return F.when(F.col("role") == 1, agg(x).over(up)).otherwise(agg(x).over(down)).alias(x)

    edges = u.select(
        "check_id", "site_id", "spoiled", "role",
        F.when(F.col("role") == 1, F.count("n").over(up)).otherwise(F.count("n").over(down)).alias("n"),
        edge("a", F.sum), edge("c", F.sum), edge("t", F.max), edge("h", F.max),
    ).where(F.col("role") > 0).drop("role")

    # Whole blocks strictly between a's and b's blocks.  Per (site, block)
    # totals, with an empty row at every block a check looks up from, come
    # from one aggregate (a busy site's checks collapse map-side to one row
    # per block); the frames run over those rows only, whose number per site
    # is bounded by the time span, and each check takes its row by an
    # equi-join on (site, block) that adaptive execution can split if skewed.
    lookups = c.select(
        "site_id", blk(F.col("hi")).alias("blk"), no("int").alias("n"), no("int").alias("a"),
        no("int").alias("c"), no("double").alias("t"), no("double").alias("h"),
    )
    per_block = s.select("site_id", "blk", "n", "a", "c", "t", "h").unionByName(lookups).groupBy("site_id", "blk").agg(
        F.count("n").alias("n"), F.sum("a").alias("a"), F.sum("c").alias("c"),
        F.max("t").alias("t"), F.max("h").alias("h"),
    )
    wb = Window.partitionBy("site_id").orderBy("blk")
    near = wb.rangeBetween(-(gap - 1), -1)   # when b's block is a's block + gap
    far = wb.rangeBetween(-gap, -1)          # when it is a's block + gap + 1
    aggs = {"n": F.sum, "a": F.sum, "c": F.sum, "t": F.max, "h": F.max}
    spans = per_block.select(
        "site_id", "blk",
        *[agg(x).over(near).alias(f"{x}_near") for x, agg in aggs.items()],
        *[agg(x).over(far).alias(f"{x}_far") for x, agg in aggs.items()],
    )
    looking = c.select("check_id", "site_id", "spoiled", blk(F.col("hi")).alias("blk"),
                       (blk(F.col("hi")) - blk(F.col("lo"))).alias("d"))
    mid = looking.join(spans, ["site_id", "blk"]).select(
        "check_id", "site_id", "spoiled",
        *[F.when(F.col("d") == gap, F.col(f"{x}_near")).otherwise(F.col(f"{x}_far")).alias(x) for x in aggs],
    )

    parts = edges.unionByName(mid)
    return parts.groupBy("check_id", "site_id", "spoiled").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("window_count"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("alert_windows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("critical_windows"),
        F.max("t").alias("max_temperature_avg"),
        F.max("h").alias("max_humidity_avg"),
    )
