"""From alerting windows to the few messages that an on-call person should get.

A lasting fault makes every window of its site alert, several each minute.  A
site's first alert is sent, then one when it worsens, then reminders; what is
held back in between is counted in the next message.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import TimerValues

from hygrotherm.config import ALERT_STATUSES
from hygrotherm.plans.backfill import STATUS_COLUMNS

PAUSE_S = 15 * 60
_MESSAGES = (
    "site_id string, window_start bigint, window_end bigint, temperature_avg double, humidity_avg double, "
    "status string, held_back bigint"
)
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_LAST_SENT = "sent bigint, critical bigint, held_back bigint"


class AlertFollower(StatefulProcessor):
    """Decides for one site at a time which of its new alerting windows are sent.

    State is when its last sent window and its last sent critical one started,
    and how many windows were held back since.
    """

    def __init__(self, pause_us: int):
        self.pause_us = pause_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("last_sent", _LAST_SENT)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        sent, critical, held_back = self.state.get() or (None, None, 0)
        windows = pd.concat(rows).sort_values("window_start")
        chosen, counts = [], []
        is_critical = windows["status"].str.startswith("CRITICAL_")
        for i, (start, worse) in enumerate(zip(windows["window_start"].tolist(), is_critical, strict=True)):
            last = critical if worse else sent
            if last is not None and start - last < self.pause_us:
                held_back += 1
                continue
            chosen.append(i)
            counts.append(held_back)
            sent, held_back = start, 0
            critical = start if worse else critical
        self.state.update((sent, critical, held_back))
        yield windows.iloc[chosen].assign(held_back=counts)

    def close(self) -> None:
        pass


def alert_notifications(statuses: DataFrame, pause_s: float = PAUSE_S) -> DataFrame:
    """The windows of a stream of site-window statuses that are sent as messages.

    A site's alerting windows are taken in order of their start.  One is sent
    when no sent window of the site started less than ``pause_s`` before it; a
    critical one also when no sent critical window did.  ``held_back`` counts
    the site's windows that were not sent since its message before.  Windows
    without a site are one site.  ``statuses`` must give earlier windows in
    earlier micro-batches, as the monitor does.
    """
    # Times are plain numbers here, so that any year fits and windows closed long ago are never taken for late.
    alerts = statuses.where(F.col("status").isin(*ALERT_STATUSES)).select(
        "site_id",
        F.unix_micros("window_start").alias("window_start"),
        F.unix_micros("window_end").alias("window_end"),
        "temperature_avg",
        "humidity_avg",
        "status",
    )
    messages = alerts.groupBy("site_id").transformWithStateInPandas(
        AlertFollower(int(pause_s * 1_000_000)), _MESSAGES, "append", "none"
    )
    times = {c: F.timestamp_micros(c).alias(c) for c in ("window_start", "window_end")}
    return messages.select(*[times.get(c, F.col(c)) for c in STATUS_COLUMNS], "held_back")


def start_alert_notifications(
    statuses: DataFrame, *, checkpoint: str, folder: str, pause_s: float = PAUSE_S, trigger: dict | None = None
) -> StreamingQuery:
    """Append each message for a stream of statuses to ``folder`` once, across restarts with the same checkpoint.

    ``statuses`` is for instance :func:`hygrotherm.streaming.monitor.monitor_statuses` over the topics.

    State is kept in RocksDB, which this kind of stream needs; the session's own choice holds for other streams.
    To count its rows for progress reports, RocksDB would look up each window once more before every write, so
    they are not counted unless the session sets ``COUNTS_ROWS``.
    """
    writer = alert_notifications(statuses, pause_s).writeStream.outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    writer = writer.option("checkpointLocation", checkpoint).format("parquet").option("path", folder)
    conf = statuses.sparkSession.conf
    before = {name: conf.get(name, None) for name in (STORE, COUNTS_ROWS)}
    conf.set(STORE, ROCKSDB)
    conf.set(COUNTS_ROWS, before[COUNTS_ROWS] or "false")
    try:
        # A started stream has its own copy of the settings.
        return writer.start()
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
