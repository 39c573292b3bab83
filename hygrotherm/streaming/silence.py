"""Alarms for sites that stop sending, and all-clears when they are heard again.

No record announces a silence, so each watched site keeps a timer in the
stream's state.  The clock is the arrival time of all records together: a
site's timer runs out while others are still heard.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hygrotherm.operators.readings import normalize_readings

NOTICES = "site_id string, silent_since bigint, notice string, notice_ts bigint"
NOTICE_TABLE = "site_id string, silent_since timestamp, notice string, notice_ts timestamp"


def follow_site(limit_us: int):
    """The state function of one site: notices from its new arrival times and from its timer.

    State is when the site was last heard and whether its silence was reported.
    Times up to that one are repeats and change nothing.
    """

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        heard, watched = [np.empty(0, dtype=np.int64)], []
        if not state.hasTimedOut:
            for frame in frames:
                heard.append(frame["at"].to_numpy()[~frame["watched"].to_numpy()])
                watched += frame["at"][frame["watched"]].tolist()
        if state.exists:
            last, reported = state.get
        elif watched:
            last, reported = min(watched), False
        else:
            return  # not a watched site
        times = np.unique(np.concatenate(heard))
        times = np.concatenate([[last], times[times > last]])
        notices = []
        for i in np.flatnonzero(np.diff(times) > limit_us):
            if i or not reported:
                notices.append((key[0], times[i], "ALARM", times[i] + limit_us))
            notices.append((key[0], times[i], "ALL_CLEAR", times[i + 1]))
        if len(times) > 1:
            last, reported = int(times[-1]), False
        due = last + limit_us
        if not reported and due < state.getCurrentWatermarkMs() * 1000:
            notices.append((key[0], last, "ALARM", due))
            reported = True
        state.update((last, reported))
        if not reported:
            state.setTimeoutTimestamp(due // 1000)
        yield pd.DataFrame(notices, columns=["site_id", "silent_since", "notice", "notice_ts"])

    return follow


def silence_notices(records: DataFrame, registry: DataFrame, since: dt.datetime, limit_s: float = 60) -> DataFrame:
    """One 'ALARM' per silence longer than ``limit_s``, and one 'ALL_CLEAR' when it ends.

    ``records`` and ``registry`` are streams of log records, in arrival order,
    and of the site registry.  Sites without a retirement date are watched
    from ``since`` on.  Any record that names a site exactly counts, whatever
    else it holds.
    """
    heard = normalize_readings(records).select("site_id", F.col("broker_ts").alias("heard_at"), F.lit(False).alias("watched"))
    watched = registry.where("retired_on is null").select("site_id", F.lit(since).alias("heard_at"), F.lit(True).alias("watched"))
    arrivals = heard.where("site_id is not null").unionByName(watched).withWatermark("heard_at", "0 seconds")
    notices = (
        arrivals.withColumn("at", F.unix_micros("heard_at"))
        .groupBy("site_id")
        .applyInPandasWithState(
            follow_site(int(limit_s * 1_000_000)), NOTICES, "last bigint, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return notices.select(
        "site_id",
        F.timestamp_micros("silent_since").alias("silent_since"),
        "notice",
        F.timestamp_micros("notice_ts").alias("notice_ts"),
    )


def start_silence_alarms(
    records: DataFrame, registry: DataFrame, *, since: dt.datetime, checkpoint: str, folder: str,
    limit_s: float = 60, trigger: dict | None = None,
) -> StreamingQuery:
    """Append each notice of :func:`silence_notices` to ``folder`` once, across restarts with the same checkpoint."""
    writer = silence_notices(records, registry, since, limit_s).writeStream.outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).format("parquet").option("path", folder).start()
