"""DuckDB SQL that states what the deterministic jobs return.

Each constant computes one job's result over the raw tables registered as
views under their own names (temperature_feed, humidity_feed, sites,
band_profiles, goods_checks).  The tests run them with DuckDB and compare
with the Spark jobs.  Timestamps are returned as UTC wall-clock values.
"""

# Typed readings of both feeds: payload decoding with exact JSON types,
# NaN/Infinity tokens as NULL, strict ISO-8601 event times converted to UTC.
READINGS_SQL = r"""
WITH feed AS (
  SELECT 'temperature' AS metric, 'suhu_val' AS vf, * FROM temperature_feed
  UNION ALL
  SELECT 'humidity', 'kelembaban_val', * FROM humidity_feed
), txt AS (
  SELECT *, try(decode(value)) AS t0 FROM feed
), js AS (
  SELECT *, CASE WHEN json_valid(t1) AND json_type(t1) = 'OBJECT' THEN t1::JSON END AS j
  FROM (SELECT *, regexp_replace(t0, '(:\s*)-?(NaN|Infinity)(\s*[,}])', '\1null\3', 'g') AS t1 FROM txt)
), dec AS (
  SELECT metric, topic, kafka_partition, kafka_offset, broker_ts, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.id_lokasi') = 'VARCHAR' THEN json_extract_string(j, '$.id_lokasi')
         WHEN json_type(j, '$.id_lokasi') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.id_lokasi')::VARCHAR
    END AS site_id,
    CASE WHEN json_type(j, '$.' || vf) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.' || vf)::DOUBLE END AS v,
    CASE WHEN json_type(j, '$.timestamp_event') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp_event')
         WHEN json_type(j, '$.timestamp_event') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.timestamp_event')::VARCHAR
    END AS ts_text
  FROM js
), parts AS (
  SELECT *, regexp_extract(ts_text,
    '^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)(Z|[+-][0-9]{2}:[0-9]{2})?)?)?)?$',
    ['y', 'mo', 'd', 'clock', 'off']) AS p
  FROM dec
)
SELECT metric, topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, is_object, site_id,
  CASE WHEN isfinite(v) THEN v END AS value,
  CASE WHEN p.y <> '' THEN timezone('UTC', TRY_CAST(p.y || '-' || coalesce(nullif(p.mo, ''), '01') || '-'
       || coalesce(nullif(p.d, ''), '01') || ' ' || coalesce(nullif(p.clock, ''), '00:00')
       || replace(coalesce(nullif(p.off, ''), '+00:00'), 'Z', '+00:00') AS TIMESTAMPTZ)) END AS event_ts
FROM parts
"""

NORMALIZE_READINGS_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, broker_ts, site_id, value, event_ts FROM ({READINGS_SQL})
"""

INGEST_FEEDS_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, broker_ts, site_id, value, event_ts, reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE WHEN NOT is_object THEN 'not_json' WHEN site_id IS NULL THEN 'no_site'
                 WHEN value IS NULL THEN 'bad_value' WHEN event_ts IS NULL THEN 'bad_time' END AS reason
  FROM ({READINGS_SQL})
)
"""

PAYLOAD_VALIDATION_SQL = f"""
SELECT metric, reason, count(*) AS record_count FROM ({INGEST_FEEDS_SQL}) GROUP BY metric, reason
"""

# Each reading in its three 15 s windows sliding by 5 s (epoch microseconds).
SLIDING_WINDOWS_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, site_id, value, event_ts,
       make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end
FROM (
  SELECT *, (epoch_us(event_ts) // 5000000 - i) * 5000000 AS ws
  FROM ({READINGS_SQL}), (SELECT unnest([0, 1, 2]) AS i)
  WHERE event_ts IS NOT NULL
)
"""

# Exact mean of values at 6 decimals, rounded half away from zero to 2 decimals:
# s is the sum in millionths, n the count.
MEAN_SQL = (
    "CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n} * 10000) // (2 * {n} * 10000)) / 100.0 END"
)
MICRO_SQL = "round(value * 1000000)::HUGEINT"

WINDOW_AVERAGE_SQL = f"""
SELECT metric, site_id, window_start, window_end, {MEAN_SQL.format(s='s', n='n')} AS avg_value
FROM (
  SELECT metric, site_id, window_start, window_end, sum({MICRO_SQL}) AS s, count(value) AS n
  FROM ({SLIDING_WINDOWS_SQL}) GROUP BY ALL
)
"""

ALIGN_METRICS_SQL = f"""
SELECT site_id, window_start, window_end,
       {MEAN_SQL.format(s='ts', n='tn')} AS temperature_avg, {MEAN_SQL.format(s='hs', n='hn')} AS humidity_avg
FROM (
  SELECT site_id, window_start, window_end,
    sum(CASE WHEN metric = 'temperature' THEN {MICRO_SQL} END) AS ts,
    count(CASE WHEN metric = 'temperature' THEN value END) AS tn,
    sum(CASE WHEN metric = 'humidity' THEN {MICRO_SQL} END) AS hs,
    count(CASE WHEN metric = 'humidity' THEN value END) AS hn
  FROM ({SLIDING_WINDOWS_SQL}) GROUP BY ALL
)
"""

_STATUS = """CASE
  WHEN temperature_avg IS NULL AND humidity_avg IS NULL THEN 'NO_DATA'
  WHEN temperature_avg IS NULL THEN 'TEMPERATURE_MISSING'
  WHEN humidity_avg IS NULL THEN 'HUMIDITY_MISSING'
  WHEN temperature_avg > 30 AND humidity_avg > 75 THEN 'CRITICAL_HOT_HUMID'
  WHEN temperature_avg < 15 AND humidity_avg < 40 THEN 'CRITICAL_COLD_DRY'
  WHEN temperature_avg > 30 THEN 'WARNING_HOT'
  WHEN temperature_avg < 15 THEN 'WARNING_COLD'
  WHEN humidity_avg > 75 THEN 'WARNING_HUMID'
  WHEN humidity_avg < 40 THEN 'WARNING_DRY'
  WHEN temperature_avg BETWEEN 18 AND 25 AND humidity_avg BETWEEN 50 AND 65 THEN 'OPTIMAL'
  ELSE 'NEEDS_ATTENTION' END"""

STATUS_BACKFILL_SQL = f"""
SELECT site_id, window_start, window_end, temperature_avg, humidity_avg, {_STATUS} AS status
FROM ({ALIGN_METRICS_SQL})
"""

MISSING_METRICS_SQL = f"""
SELECT site_id, window_start, CASE WHEN temperature_avg IS NULL AND humidity_avg IS NULL THEN 'NO_DATA'
  WHEN temperature_avg IS NULL THEN 'TEMPERATURE_MISSING' WHEN humidity_avg IS NULL THEN 'HUMIDITY_MISSING' END AS missing_status
FROM ({ALIGN_METRICS_SQL})
"""

CRITICAL_CONDITIONS_SQL = f"""
SELECT site_id, window_start, CASE WHEN temperature_avg > 30 AND humidity_avg > 75 THEN 'CRITICAL_HOT_HUMID'
  WHEN temperature_avg < 15 AND humidity_avg < 40 THEN 'CRITICAL_COLD_DRY' END AS critical_status
FROM ({ALIGN_METRICS_SQL})
"""

METRIC_WARNINGS_SQL = f"""
SELECT site_id, window_start, CASE WHEN temperature_avg > 30 THEN 'WARNING_HOT' WHEN temperature_avg < 15 THEN 'WARNING_COLD'
  WHEN humidity_avg > 75 THEN 'WARNING_HUMID' WHEN humidity_avg < 40 THEN 'WARNING_DRY' END AS warning_status
FROM ({ALIGN_METRICS_SQL})
"""

IDEAL_CONDITIONS_SQL = f"""
SELECT site_id, window_start,
  coalesce(temperature_avg BETWEEN 18 AND 25 AND humidity_avg BETWEEN 50 AND 65, false) AS is_ideal
FROM ({ALIGN_METRICS_SQL})
"""

IMPUTE_MIDPOINT_SQL = f"""
SELECT *, coalesce(temperature_avg, 21.5) AS temperature_filled, coalesce(humidity_avg, 57.5) AS humidity_filled
FROM ({ALIGN_METRICS_SQL})
"""

THRESHOLD_ALERTS_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, site_id, value, event_ts, lim AS limit_value
FROM (SELECT *, CASE metric WHEN 'temperature' THEN 80.0 ELSE 70.0 END AS lim FROM ({READINGS_SQL}))
WHERE value > lim
"""

STATUS_REPORT_SQL = f"""
SELECT site_id, window_start, window_end, round(temperature_avg, 1) AS temperature_c,
       round(humidity_avg, 1) AS humidity_pct, status
FROM ({STATUS_BACKFILL_SQL}) ORDER BY site_id NULLS FIRST, window_start
"""

STATUS_COUNTS_DAILY_SQL = f"""
SELECT site_id, day, status, window_count, window_count / sum(window_count) OVER (PARTITION BY site_id, day) AS share
FROM (SELECT site_id, window_start::DATE AS day, status, count(*) AS window_count FROM ({STATUS_BACKFILL_SQL}) GROUP BY ALL)
"""

WORST_SITES_TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY critical_windows DESC, warning_windows DESC, site_id))::INTEGER AS rank,
       site_id, critical_windows, warning_windows, total_windows
FROM (
  SELECT site_id, count(*) FILTER (WHERE status IN ('CRITICAL_HOT_HUMID', 'CRITICAL_COLD_DRY')) AS critical_windows,
         count(*) FILTER (WHERE status LIKE 'WARNING\\_%' ESCAPE '\\') AS warning_windows, count(*) AS total_windows
  FROM ({STATUS_BACKFILL_SQL}) WHERE site_id IS NOT NULL GROUP BY site_id
) WHERE critical_windows > 0
ORDER BY rank LIMIT 10
"""

CURRENT_SITE_STATUS_SQL = f"""
SELECT site_id, window_start, window_end, temperature_avg, humidity_avg, status, last_alert_window_start
FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY window_start DESC) AS rn,
    max(CASE WHEN status LIKE 'CRITICAL\\_%' ESCAPE '\\' OR status LIKE 'WARNING\\_%' ESCAPE '\\' THEN window_start END)
      OVER (PARTITION BY site_id) AS last_alert_window_start
  FROM ({STATUS_BACKFILL_SQL})
) WHERE rn = 1
"""

STATUS_TRANSITIONS_SQL = f"""
SELECT site_id, window_start, previous_window_start, previous_status, status
FROM (
  SELECT *, lag(window_start) OVER w AS previous_window_start, lag(status) OVER w AS previous_status
  FROM ({STATUS_BACKFILL_SQL}) WINDOW w AS (PARTITION BY site_id ORDER BY window_start)
) WHERE previous_status IS NOT NULL AND status <> previous_status
"""

HOURLY_ROLLUP_SQL = f"""
SELECT metric, site_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS reading_count,
       count(value) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS avg_value
FROM ({READINGS_SQL}) WHERE event_ts IS NOT NULL GROUP BY ALL
"""

DAILY_EXTREMES_SQL = f"""
SELECT metric, site_id, event_ts::DATE AS day, min(value) AS min_value, arg_min(event_ts, (value, event_ts)) AS min_ts,
       max(value) AS max_value, arg_min(event_ts, (-value, event_ts)) AS max_ts
FROM ({READINGS_SQL}) WHERE value IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
"""

VALUE_HISTOGRAM_SQL = f"""
SELECT metric, floor(value)::DOUBLE AS bin_low, count(*) AS reading_count
FROM ({READINGS_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

PARTITION_LAG_REPORT_SQL = """
WITH f AS (SELECT * FROM temperature_feed UNION ALL SELECT * FROM humidity_feed)
SELECT topic, kafka_partition, count(DISTINCT kafka_offset) AS record_count, min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset, max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       timezone('UTC', min(broker_ts)) AS first_broker_ts, timezone('UTC', max(broker_ts)) AS last_broker_ts,
       count(*) - count(DISTINCT kafka_offset) AS duplicate_rows
FROM f GROUP BY topic, kafka_partition
"""

DUPLICATE_MESSAGE_AUDIT_SQL = """
WITH f AS (SELECT * FROM temperature_feed UNION ALL SELECT * FROM humidity_feed),
r AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM f)
SELECT t.topic, t.total_rows, d.distinct_records, t.total_rows - d.distinct_records AS repeated_rows,
       d.null_payloads, d.distinct_payloads, d.distinct_records - d.null_payloads - d.distinct_payloads AS retry_copies
FROM (SELECT topic, count(*) AS total_rows FROM f GROUP BY topic) t
JOIN (SELECT topic, count(*) AS distinct_records, count(*) FILTER (WHERE value IS NULL) AS null_payloads,
             count(DISTINCT value) AS distinct_payloads FROM r GROUP BY topic) d USING (topic)
"""

DEDUP_READINGS_SQL = f"""
SELECT metric, site_id, event_ts, value, first.b AS broker_ts, first.p AS kafka_partition, first.o AS kafka_offset, copies
FROM (
  SELECT metric, site_id, event_ts, value, min({{'b': broker_ts, 'p': kafka_partition, 'o': kafka_offset}}) AS first,
         count(*) AS copies
  FROM ({READINGS_SQL}) WHERE event_ts IS NOT NULL GROUP BY ALL
)
"""

FEED_VOLUME_BY_MINUTE_SQL = f"""
SELECT metric, date_trunc('minute', broker_ts) AS minute_start, count(*) AS record_count,
       count(*) FILTER (WHERE NOT valid) AS invalid_count, count(DISTINCT site_id) AS distinct_sites
FROM ({INGEST_FEEDS_SQL}) GROUP BY ALL
"""

SILENT_SITES_SQL = f"""
SELECT s.site_id, m.metric, s.site_name
FROM sites s, (SELECT unnest(['temperature', 'humidity']) AS metric) m
WHERE s.retired_on IS NULL AND NOT EXISTS (
  SELECT 1 FROM ({READINGS_SQL}) r
  WHERE r.site_id = s.site_id AND r.metric = m.metric AND r.value IS NOT NULL AND r.event_ts IS NOT NULL)
"""

UNKNOWN_SITE_READINGS_SQL = f"""
SELECT r.metric, r.site_id, r.reading_count, s.site_id AS suggested_site_id
FROM (SELECT metric, site_id, count(*) AS reading_count FROM ({READINGS_SQL}) GROUP BY ALL) r
LEFT JOIN sites s ON upper(regexp_replace(r.site_id, '^[ \\t]+|[ \\t]+$', '', 'g')) = s.site_id
WHERE r.site_id IS NULL OR r.site_id NOT IN (SELECT site_id FROM sites)
"""

RETIRED_SITE_READINGS_SQL = f"""
SELECT r.metric, r.kafka_partition, r.kafka_offset, r.site_id, r.event_ts, r.value, s.retired_on
FROM ({READINGS_SQL}) r JOIN sites s ON r.site_id = s.site_id
WHERE r.event_ts IS NOT NULL AND s.retired_on IS NOT NULL AND r.event_ts::DATE > s.retired_on
"""

REGION_HOURLY_SUMMARY_SQL = f"""
SELECT upper(trim(s.region)) AS region, date_trunc('hour', b.window_start) AS hour_start,
       count(DISTINCT b.site_id) AS site_count, count(*) AS window_count,
       count(*) FILTER (WHERE b.status LIKE 'WARNING\\_%' ESCAPE '\\' OR b.status LIKE 'CRITICAL\\_%' ESCAPE '\\') AS alert_windows,
       count(*) FILTER (WHERE b.status IN ('NO_DATA', 'TEMPERATURE_MISSING', 'HUMIDITY_MISSING')) AS missing_windows,
       avg(b.temperature_avg) AS avg_temperature, avg(b.humidity_avg) AS avg_humidity
FROM ({STATUS_BACKFILL_SQL}) b JOIN sites s ON b.site_id = s.site_id GROUP BY ALL
"""

GOODS_CLASS_EXPOSURE_SQL = f"""
SELECT s.goods_class, b.window_start::DATE AS day, count(*) AS total_windows,
       count(*) FILTER (WHERE b.status LIKE 'CRITICAL\\_%' ESCAPE '\\') AS critical_windows,
       count(*) FILTER (WHERE b.status LIKE 'WARNING\\_%' ESCAPE '\\') AS warning_windows,
       count(DISTINCT b.site_id) AS site_count
FROM ({STATUS_BACKFILL_SQL}) b JOIN sites s ON b.site_id = s.site_id GROUP BY ALL
"""

READING_GAPS_SQL = f"""
SELECT metric, site_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s
FROM (
  SELECT metric, site_id, lag(event_ts) OVER (PARTITION BY metric, site_id ORDER BY event_ts) AS gap_start, event_ts AS gap_end
  FROM ({READINGS_SQL}) WHERE event_ts IS NOT NULL AND site_id IS NOT NULL
) WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 60000000
"""

JOIN_WINDOWS_SQL = f"""
WITH a AS ({WINDOW_AVERAGE_SQL})
SELECT t.site_id AS t_site_id, t.window_start AS t_window_start, t.window_end AS t_window_end, t.avg_value AS temperature_avg,
       h.site_id AS h_site_id, h.window_start AS h_window_start, h.window_end AS h_window_end, h.avg_value AS humidity_avg
FROM (SELECT * FROM a WHERE metric = 'temperature') t
FULL OUTER JOIN (SELECT * FROM a WHERE metric = 'humidity') h
  ON t.site_id IS NOT DISTINCT FROM h.site_id AND t.window_start = h.window_start AND t.window_end = h.window_end
"""

_R = f"({READINGS_SQL})"

SESSION_BURSTS_SQL = f"""
WITH r AS (SELECT site_id, event_ts FROM {_R} WHERE event_ts IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > 30000000
                 THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY site_id ORDER BY event_ts)
),
g AS (SELECT *, sum(new) OVER (PARTITION BY site_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT site_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 SECOND AS session_end, count(*) AS reading_count
FROM g GROUP BY site_id, sid
"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH r AS (
  SELECT metric, site_id, event_ts, kafka_partition, kafka_offset, value FROM {_R}
  WHERE event_ts IS NOT NULL AND value IS NOT NULL AND site_id IS NOT NULL
),
f AS (
  SELECT *, CASE WHEN lag(value) OVER w IS DISTINCT FROM value THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY metric, site_id ORDER BY event_ts, kafka_partition, kafka_offset)
),
g AS (
  SELECT *, sum(new) OVER (PARTITION BY metric, site_id ORDER BY event_ts, kafka_partition, kafka_offset
                           ROWS UNBOUNDED PRECEDING) AS rid FROM f
)
SELECT metric, site_id, min(event_ts) AS run_start, max(event_ts) AS run_end, min(value) AS value, count(*) AS run_length
FROM g GROUP BY metric, site_id, rid HAVING count(*) >= 10
"""

ALERT_EPISODES_SQL = f"""
WITH a AS (
  SELECT *, list_position(['CRITICAL_HOT_HUMID', 'CRITICAL_COLD_DRY', 'WARNING_HOT', 'WARNING_COLD', 'WARNING_HUMID',
                           'WARNING_DRY'], status) AS sev
  FROM ({STATUS_BACKFILL_SQL})
  WHERE status IN ('CRITICAL_HOT_HUMID', 'CRITICAL_COLD_DRY', 'WARNING_HOT', 'WARNING_COLD', 'WARNING_HUMID', 'WARNING_DRY')
),
g AS (SELECT *, epoch_us(window_start) // 5000000 - row_number() OVER (PARTITION BY site_id ORDER BY window_start) AS grp FROM a)
SELECT site_id, min(window_start) AS first_window_start, max(window_end) AS last_window_end, count(*) AS window_count,
       ['CRITICAL_HOT_HUMID', 'CRITICAL_COLD_DRY', 'WARNING_HOT', 'WARNING_COLD', 'WARNING_HUMID', 'WARNING_DRY'][min(sev)] AS worst_status,
       count(*) FILTER (WHERE status LIKE 'CRITICAL\\_%' ESCAPE '\\') AS critical_count
FROM g GROUP BY site_id, grp
"""

DATA_COMPLETENESS_SQL = f"""
WITH u AS (SELECT * FROM {_R} WHERE value IS NOT NULL AND event_ts IS NOT NULL),
hours AS (SELECT DISTINCT metric, date_trunc('hour', event_ts) AS hour_start FROM u),
slots AS (
  SELECT metric, site_id, date_trunc('hour', event_ts) AS hour_start, count(DISTINCT epoch_us(event_ts) // 5000000) AS n
  FROM u GROUP BY ALL
)
SELECT s.site_id, h.metric, h.hour_start, coalesce(x.n, 0) AS slots_with_data, coalesce(x.n, 0) / 720.0 AS completeness
FROM sites s JOIN hours h ON true
LEFT JOIN slots x ON x.site_id = s.site_id AND x.metric = h.metric AND x.hour_start = h.hour_start
"""

ROLLING_MINUTE_AVERAGE_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, site_id, event_ts, value,
       avg(value) OVER w AS rolling_avg, count(value) OVER w AS rolling_count
FROM {_R} WHERE event_ts IS NOT NULL
WINDOW w AS (PARTITION BY metric, site_id ORDER BY epoch_us(event_ts) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)
"""

ASOF_HUMIDITY_JOIN_SQL = f"""
WITH r AS {_R},
t AS (SELECT * FROM r WHERE metric = 'temperature' AND event_ts IS NOT NULL),
h AS (SELECT * FROM r WHERE metric = 'humidity' AND event_ts IS NOT NULL AND site_id IS NOT NULL),
m AS (
  SELECT t.kafka_partition AS tp, t.kafka_offset AS tk,
         arg_max({{'ts': h.event_ts, 'v': h.value}}, (epoch_us(h.event_ts), -h.kafka_partition, -h.kafka_offset)) AS best
  FROM t JOIN h ON t.site_id = h.site_id AND h.event_ts <= t.event_ts AND h.event_ts >= t.event_ts - INTERVAL 60 SECOND
  GROUP BY t.kafka_partition, t.kafka_offset
)
SELECT t.kafka_partition, t.kafka_offset, t.site_id, t.event_ts, t.value AS temperature_value,
       m.best.ts AS humidity_ts, m.best.v AS humidity_value
FROM t LEFT JOIN m ON m.tp = t.kafka_partition AND m.tk = t.kafka_offset
"""

INTERVAL_PAIRING_SQL = f"""
WITH r AS {_R},
t AS (SELECT * FROM r WHERE metric = 'temperature' AND event_ts IS NOT NULL AND site_id IS NOT NULL),
h AS (SELECT * FROM r WHERE metric = 'humidity' AND event_ts IS NOT NULL AND site_id IS NOT NULL),
m AS (
  SELECT t.kafka_partition AS tp, t.kafka_offset AS tk,
         arg_min({{'ts': h.event_ts, 'v': h.value}},
                 (abs(epoch_us(h.event_ts) - epoch_us(t.event_ts)), epoch_us(h.event_ts), h.kafka_partition, h.kafka_offset)) AS best
  FROM t JOIN h ON t.site_id = h.site_id AND abs(epoch_us(h.event_ts) - epoch_us(t.event_ts)) <= 5000000
  GROUP BY t.kafka_partition, t.kafka_offset
)
SELECT t.kafka_partition, t.kafka_offset, t.site_id, t.event_ts AS temperature_ts, t.value AS temperature_value,
       m.best.ts AS humidity_ts, m.best.v AS humidity_value,
       (epoch_us(m.best.ts) - epoch_us(t.event_ts)) / 1e6 AS lag_s
FROM t LEFT JOIN m ON m.tp = t.kafka_partition AND m.tk = t.kafka_offset
"""

LATE_READING_AUDIT_SQL = f"""
SELECT metric, kafka_partition, kafka_offset, broker_ts, site_id, event_ts, front_ts,
       (epoch_us(front_ts) - epoch_us(event_ts)) / 1e6 AS behind_s
FROM (
  SELECT *, max(event_ts) OVER (PARTITION BY metric ORDER BY broker_ts, kafka_partition, kafka_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front_ts
  FROM {_R} WHERE event_ts IS NOT NULL
) WHERE epoch_us(event_ts) < epoch_us(front_ts) - 20000000
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
SELECT metric, site_id, count(*) AS reading_count, count(*) FILTER (WHERE lag_s > 20) AS late_count,
       count(*) FILTER (WHERE lag_s < 0) AS early_count, max(lag_s) AS max_lag_s,
       list_sort(list(lag_s))[greatest(1, (count(*) * 50 + 99) // 100)] AS p50_lag_s,
       list_sort(list(lag_s))[greatest(1, (count(*) * 99 + 99) // 100)] AS p99_lag_s
FROM (SELECT metric, site_id, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag_s FROM {_R} WHERE event_ts IS NOT NULL)
GROUP BY metric, site_id
"""

ZSCORE_ANOMALIES_SQL = f"""
WITH r AS (SELECT * FROM {_R} WHERE value IS NOT NULL AND event_ts IS NOT NULL AND site_id IS NOT NULL),
m AS (SELECT metric, site_id, avg(value) AS site_mean, stddev_pop(value) AS site_stddev FROM r GROUP BY ALL)
SELECT r.metric, r.kafka_partition, r.kafka_offset, r.site_id, r.event_ts, r.value, m.site_mean, m.site_stddev,
       (r.value - m.site_mean) / m.site_stddev AS z
FROM r JOIN m USING (metric, site_id)
WHERE m.site_stddev > 0 AND abs(r.value - m.site_mean) > 4 * m.site_stddev
"""

CHECK_CONDITIONS_BEFORE_SQL = f"""
WITH s AS ({STATUS_BACKFILL_SQL})
SELECT c.check_id, c.site_id, c.spoiled, count(s.site_id) AS window_count,
       count(*) FILTER (WHERE s.status LIKE 'WARNING\\_%' ESCAPE '\\' OR s.status LIKE 'CRITICAL\\_%' ESCAPE '\\') AS alert_windows,
       count(*) FILTER (WHERE s.status LIKE 'CRITICAL\\_%' ESCAPE '\\') AS critical_windows,
       max(s.temperature_avg) AS max_temperature_avg, max(s.humidity_avg) AS max_humidity_avg
FROM goods_checks c LEFT JOIN s ON s.site_id = c.site_id
  AND s.window_start >= timezone('UTC', c.checked_at) - INTERVAL 1 HOUR AND s.window_end <= timezone('UTC', c.checked_at)
GROUP BY c.check_id, c.site_id, c.spoiled
"""

SPOILAGE_BY_EXPOSURE_SQL = f"""
SELECT exposure, count(*) AS checks, count(*) FILTER (WHERE spoiled) AS spoiled_checks,
       count(*) FILTER (WHERE spoiled) / count(*) AS spoiled_rate
FROM (
  SELECT *, CASE WHEN critical_windows > 0 THEN 'critical' WHEN alert_windows > 0 THEN 'warning'
                 WHEN window_count > 0 THEN 'clear' ELSE 'unmonitored' END AS exposure
  FROM ({CHECK_CONDITIONS_BEFORE_SQL}) WHERE spoiled IS NOT NULL
) GROUP BY exposure
"""

CUSUM_DRIFT_ALARM_SQL = f"""
WITH a AS (
  SELECT site_id, window_start, avg_value, avg_value::DECIMAL(18, 2) - 22.0 AS y
  FROM ({WINDOW_AVERAGE_SQL}) WHERE metric = 'temperature' AND avg_value IS NOT NULL AND site_id IS NOT NULL
),
c AS (SELECT *, sum(y) OVER w AS c, min(sum_y) OVER w AS mn FROM (
        SELECT *, sum(y) OVER (PARTITION BY site_id ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS sum_y FROM a)
      WINDOW w AS (PARTITION BY site_id ORDER BY window_start ROWS UNBOUNDED PRECEDING)),
s AS (SELECT *, c - least(mn, 0) AS s FROM c)
SELECT site_id, window_start, avg_value, s::DOUBLE AS cusum FROM (
  SELECT *, coalesce(lag(s) OVER (PARTITION BY site_id ORDER BY window_start), 0) AS prev_s FROM s
) WHERE s > 5 AND prev_s <= 5
"""

RATE_OF_CHANGE_ALERTS_SQL = f"""
WITH a AS (SELECT * FROM ({WINDOW_AVERAGE_SQL}) WHERE site_id IS NOT NULL AND avg_value IS NOT NULL)
SELECT cur.metric, cur.site_id, cur.window_start, prev.avg_value AS previous_avg, cur.avg_value,
       (cur.avg_value::DECIMAL(18, 2) - prev.avg_value::DECIMAL(18, 2))::DOUBLE AS delta
FROM a cur JOIN a prev ON cur.metric = prev.metric AND cur.site_id = prev.site_id
  AND prev.window_start = cur.window_start - INTERVAL 5 SECOND
WHERE abs(cur.avg_value::DECIMAL(18, 2) - prev.avg_value::DECIMAL(18, 2)) > CASE cur.metric WHEN 'temperature' THEN 3.0 ELSE 10.0 END
"""

HEAVY_HITTER_SITES_SQL = f"""
SELECT metric, rank::INTEGER AS rank, site_id, reading_count FROM (
  SELECT metric, site_id, count(*) AS reading_count,
         row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, site_id) AS rank
  FROM {_R} WHERE site_id IS NOT NULL GROUP BY metric, site_id
) WHERE rank <= 5
"""

TUMBLING_MINUTE_SQL = f"""
SELECT metric, site_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       {MEAN_SQL.format(s='s', n='n')} AS avg_value, n AS value_count
FROM (
  SELECT metric, site_id, epoch_us(event_ts) // 60000000 * 60000000 AS ws, sum({MICRO_SQL}) AS s, count(value) AS n
  FROM {_R} WHERE event_ts IS NOT NULL GROUP BY ALL
)
"""

ALERT_STREAM_SQL = f"""
SELECT * FROM ({STATUS_BACKFILL_SQL})
WHERE status IN ('CRITICAL_HOT_HUMID', 'CRITICAL_COLD_DRY', 'WARNING_HOT', 'WARNING_COLD', 'WARNING_HUMID', 'WARNING_DRY')
"""

READ_TOPIC_SQL = """
SELECT 'temperature' AS metric, topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, key, value
FROM temperature_feed
UNION ALL
SELECT 'humidity', topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts), key, value FROM humidity_feed
"""

ARCHIVE_RAW_FEED_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, timezone('UTC', broker_ts) AS broker_ts, key, value,
       timezone('UTC', broker_ts)::DATE AS arrival_date, hour(timezone('UTC', broker_ts))::INTEGER AS arrival_hour
FROM (SELECT * FROM temperature_feed UNION ALL SELECT * FROM humidity_feed)
"""

# Decoded payload fields; a bare NaN or Infinity token in the value field
# decodes as that special number.
DECODE_READINGS_SQL = r"""
WITH feed AS (
  SELECT 'temperature' AS metric, 'suhu_val' AS vf, * FROM temperature_feed
  UNION ALL
  SELECT 'humidity', 'kelembaban_val', * FROM humidity_feed
), txt AS (
  SELECT *, try(decode(value)) AS t0 FROM feed
), js AS (
  SELECT *, CASE WHEN json_valid(t1) AND json_type(t1) = 'OBJECT' THEN t1::JSON END AS j
  FROM (SELECT *, regexp_replace(t0, '(:\s*)-?(NaN|Infinity)(\s*[,}])', '\1null\3', 'g') AS t1 FROM txt)
)
SELECT metric, kafka_partition, kafka_offset,
  CASE WHEN json_type(j, '$.id_lokasi') = 'VARCHAR' THEN json_extract_string(j, '$.id_lokasi')
       WHEN json_type(j, '$.id_lokasi') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.id_lokasi')::VARCHAR
  END AS site_raw,
  CASE WHEN j IS NULL THEN NULL
       WHEN regexp_matches(t0, '"' || vf || '"\s*:\s*NaN\s*[,}]') THEN 'nan'::DOUBLE
       WHEN regexp_matches(t0, '"' || vf || '"\s*:\s*-Infinity\s*[,}]') THEN '-inf'::DOUBLE
       WHEN regexp_matches(t0, '"' || vf || '"\s*:\s*Infinity\s*[,}]') THEN 'inf'::DOUBLE
       WHEN json_type(j, '$.' || vf) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.' || vf)::DOUBLE
  END AS value,
  CASE WHEN json_type(j, '$.timestamp_event') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp_event')
       WHEN json_type(j, '$.timestamp_event') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(j, '$.timestamp_event')::VARCHAR
  END AS timestamp_text
FROM js
"""

# Per registered site and UTC day: time covered by reading sessions (30 s gap)
# of each metric, and by both at once, from a sweep over the day's pieces.
SITE_UPTIME_DAILY_SQL = f"""
WITH r AS (
  SELECT metric, site_id, epoch_us(event_ts) AS us FROM {_R}
  WHERE value IS NOT NULL AND event_ts IS NOT NULL AND site_id IS NOT NULL
    AND site_id IN (SELECT site_id FROM sites)
),
f AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 30000000 THEN 1 ELSE 0 END AS new
  FROM r WINDOW w AS (PARTITION BY metric, site_id ORDER BY us)
),
g AS (SELECT *, sum(new) OVER (PARTITION BY metric, site_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS gid FROM f),
s AS (SELECT metric, site_id, min(us) AS s, max(us) + 30000000 AS e FROM g GROUP BY metric, site_id, gid),
d AS (SELECT metric, site_id, s, e, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d FROM s),
p AS (
  SELECT metric, site_id, d, greatest(s, d * 86400000000) AS ps, least(e, (d + 1) * 86400000000) AS pe FROM d
),
ev AS (
  SELECT metric, site_id, d, ps AS ts, 1 AS delta, pe - ps AS piece FROM p
  UNION ALL
  SELECT metric, site_id, d, pe AS ts, -1 AS delta, 0 AS piece FROM p
),
sw AS (
  SELECT *, sum(delta) OVER (PARTITION BY site_id, d ORDER BY ts, delta ROWS UNBOUNDED PRECEDING) AS up,
         lead(ts) OVER (PARTITION BY site_id, d ORDER BY ts, delta) - ts AS nxt
  FROM ev
)
SELECT site_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
  CAST(coalesce(sum(CASE WHEN metric = 'temperature' THEN piece END), 0) AS DOUBLE) / 1000000 AS temperature_up_s,
  CAST(coalesce(sum(CASE WHEN metric = 'humidity' THEN piece END), 0) AS DOUBLE) / 1000000 AS humidity_up_s,
  CAST(coalesce(sum(CASE WHEN up = 2 THEN nxt END), 0) AS DOUBLE) / 1000000 AS both_up_s,
  CAST(coalesce(sum(CASE WHEN up = 2 THEN nxt END), 0) AS DOUBLE) / 1000000 / 86400 AS uptime_share
FROM sw GROUP BY site_id, d
"""

REFERENCE_SQL = {
    "decode_readings": DECODE_READINGS_SQL,
    "normalize_readings": NORMALIZE_READINGS_SQL,
    "ingest_feeds": INGEST_FEEDS_SQL,
    "payload_validation": PAYLOAD_VALIDATION_SQL,
    "sliding_windows": SLIDING_WINDOWS_SQL,
    "window_average": WINDOW_AVERAGE_SQL,
    "join_windows": JOIN_WINDOWS_SQL,
    "align_metrics": ALIGN_METRICS_SQL,
    "classify_status": STATUS_BACKFILL_SQL,
    "status_backfill": STATUS_BACKFILL_SQL,
    "missing_metrics": MISSING_METRICS_SQL,
    "critical_conditions": CRITICAL_CONDITIONS_SQL,
    "metric_warnings": METRIC_WARNINGS_SQL,
    "ideal_conditions": IDEAL_CONDITIONS_SQL,
    "impute_midpoint": IMPUTE_MIDPOINT_SQL,
    "threshold_alerts": THRESHOLD_ALERTS_SQL,
    "status_report": STATUS_REPORT_SQL,
    "status_counts_daily": STATUS_COUNTS_DAILY_SQL,
    "worst_sites_top_k": WORST_SITES_TOP_K_SQL,
    "current_site_status": CURRENT_SITE_STATUS_SQL,
    "status_transitions": STATUS_TRANSITIONS_SQL,
    "hourly_rollup": HOURLY_ROLLUP_SQL,
    "daily_extremes": DAILY_EXTREMES_SQL,
    "value_histogram": VALUE_HISTOGRAM_SQL,
    "partition_lag_report": PARTITION_LAG_REPORT_SQL,
    "duplicate_message_audit": DUPLICATE_MESSAGE_AUDIT_SQL,
    "dedup_readings": DEDUP_READINGS_SQL,
    "feed_volume_by_minute": FEED_VOLUME_BY_MINUTE_SQL,
    "silent_sites": SILENT_SITES_SQL,
    "unknown_site_readings": UNKNOWN_SITE_READINGS_SQL,
    "retired_site_readings": RETIRED_SITE_READINGS_SQL,
    "region_hourly_summary": REGION_HOURLY_SUMMARY_SQL,
    "goods_class_exposure": GOODS_CLASS_EXPOSURE_SQL,
    "reading_gaps": READING_GAPS_SQL,
    "status_table_merge": STATUS_BACKFILL_SQL,
    "session_bursts": SESSION_BURSTS_SQL,
    "stuck_sensor_runs": STUCK_SENSOR_RUNS_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "data_completeness": DATA_COMPLETENESS_SQL,
    "rolling_minute_average": ROLLING_MINUTE_AVERAGE_SQL,
    "asof_humidity_join": ASOF_HUMIDITY_JOIN_SQL,
    "interval_pairing": INTERVAL_PAIRING_SQL,
    "site_uptime_daily": SITE_UPTIME_DAILY_SQL,
    "late_reading_audit": LATE_READING_AUDIT_SQL,
    "arrival_lag_profile": ARRIVAL_LAG_PROFILE_SQL,
    "zscore_anomalies": ZSCORE_ANOMALIES_SQL,
    "check_conditions_before": CHECK_CONDITIONS_BEFORE_SQL,
    "spoilage_by_exposure": SPOILAGE_BY_EXPOSURE_SQL,
    "cusum_drift_alarm": CUSUM_DRIFT_ALARM_SQL,
    "rate_of_change_alerts": RATE_OF_CHANGE_ALERTS_SQL,
    "heavy_hitter_sites": HEAVY_HITTER_SITES_SQL,
    "read_topic": READ_TOPIC_SQL,
    "archive_raw_feed": ARCHIVE_RAW_FEED_SQL,
}
