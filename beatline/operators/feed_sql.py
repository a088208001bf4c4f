"""DuckDB statements that state the feed results over the raw ``incident_feed``
table: validation, trailing counts, breaches and throttled alerts.

They restate the rules independently of Spark (JSON typing with DuckDB's JSON
functions, the cooldown with a recursive walk) and serve as checks of the
Spark jobs.
"""

from __future__ import annotations

from beatline.functions.json_fields import DISTRICT_KEYS, EVENT_KEYS, snake


def _j(key: str) -> str:
    return f"json_extract(value, '$.\"{key}\"')"


def _truthy(j: str) -> str:
    return f"""({j} IS NOT NULL AND json_type({j}) <> 'NULL'
      AND NOT (json_type({j}) = 'VARCHAR' AND json_extract_string({j}, '$') = '')
      AND NOT (json_type({j}) = 'BOOLEAN' AND CAST({j} AS VARCHAR) = 'false')
      AND NOT (json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(CAST({j} AS VARCHAR) AS DOUBLE) = 0)
      AND NOT (json_type({j}) = 'ARRAY' AND CAST({j} AS VARCHAR) = '[]')
      AND NOT (json_type({j}) = 'OBJECT' AND CAST({j} AS VARCHAR) = '{{}}'))"""


def _text(j: str) -> str:
    return f"CASE WHEN json_type({j}) = 'VARCHAR' THEN json_extract_string({j}, '$') ELSE CAST({j} AS VARCHAR) END"


IS_OBJECT = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"

_CHECKED = f"""
checked AS (
  SELECT "partition", "offset", CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS "timestamp", value,
         {IS_OBJECT} AS is_object
  FROM incident_feed),
judged AS (
  SELECT *, is_object AND {' AND '.join(
      f"coalesce(CASE WHEN is_object THEN {_truthy(_j(k))} END, false)" for k in EVENT_KEYS)} AS valid
  FROM checked)
"""

STRICT_VALID_EVENTS_SQL = f"""
WITH {_CHECKED}
SELECT "partition", "offset", "timestamp", {', '.join(f'{_text(_j(k))} AS {snake(k)}' for k in EVENT_KEYS)}
FROM judged WHERE valid
"""

REJECTED_EVENTS_SQL = f"""
WITH {_CHECKED}
SELECT "partition", "offset", "timestamp", value,
       CASE WHEN NOT is_object THEN 'parse_error' ELSE 'missing_fields' END AS reason
FROM judged WHERE NOT valid
"""

_LENIENT_DISTRICT = "coalesce(" + ", ".join(
    f"CASE WHEN {_truthy(_j(k))} THEN {_text(_j(k))} END" for k in DISTRICT_KEYS) + ", 'UNKNOWN')"

LENIENT_EVENT_DISTRICTS_SQL = f"""
WITH {_CHECKED}
SELECT "partition", "offset", "timestamp", {_LENIENT_DISTRICT} AS district
FROM checked WHERE is_object
"""

KEYED_EVENTS_SQL = f"""
SELECT "partition", "offset", "timestamp", district, case_number, date, primary_type
FROM ({STRICT_VALID_EVENTS_SQL})
"""


def trailing_counts_sql(events_sql: str, window_s: int = 300) -> str:
    return f"""
SELECT "partition", "offset", district, "timestamp" AS event_time,
       count(*) OVER (PARTITION BY district ORDER BY epoch_us("timestamp")
                      RANGE BETWEEN {window_s * 1_000_000} PRECEDING AND 1 PRECEDING)
       + row_number() OVER (PARTITION BY district, "timestamp" ORDER BY "partition", "offset") AS window_count
FROM ({events_sql})
"""


def breaches_sql(events_sql: str, window_s: int = 300, threshold: int = 5) -> str:
    return f"""
SELECT *, CAST({threshold} AS INTEGER) AS threshold FROM ({trailing_counts_sql(events_sql, window_s)})
WHERE window_count > {threshold}
"""


def alerts_sql(events_sql: str, window_s: int = 300, threshold: int = 5, cooldown_s: int = 60) -> str:
    """Cooldown as a recursive walk: from each district's first breach, step to
    the first breach at least one cooldown later."""
    c = cooldown_s * 1_000_000
    return f"""
WITH RECURSIVE b AS (
  SELECT *, epoch_us(event_time) AS t,
         row_number() OVER (PARTITION BY district ORDER BY event_time, "partition", "offset") AS rn
  FROM ({breaches_sql(events_sql, window_s, threshold)})),
nx AS (
  SELECT *, 1 + count(*) OVER (PARTITION BY district ORDER BY t
                               RANGE BETWEEN UNBOUNDED PRECEDING AND {c - 1} FOLLOWING) AS next_rn
  FROM b),
walk AS (
  SELECT district, rn, next_rn FROM nx WHERE rn = 1
  UNION ALL
  SELECT nx.district, nx.rn, nx.next_rn FROM walk JOIN nx ON nx.district = walk.district AND nx.rn = walk.next_rn)
SELECT nx.district, nx.event_time AS alert_time, nx.window_count AS event_count, nx.threshold,
       'HIGH' AS severity
FROM walk JOIN nx USING (district, rn)
"""


DISTRICT_TRAILING_COUNTS_SQL = trailing_counts_sql(STRICT_VALID_EVENTS_SQL)
THRESHOLD_BREACHES_SQL = breaches_sql(STRICT_VALID_EVENTS_SQL)
STRICT_ALERTS_SQL = alerts_sql(STRICT_VALID_EVENTS_SQL)
DELAYED_ALERTS_SQL = alerts_sql(STRICT_VALID_EVENTS_SQL.replace("incident_feed", "delayed_feed"))
LENIENT_ALERTS_SQL = alerts_sql(LENIENT_EVENT_DISTRICTS_SQL)

ALERT_DOCUMENTS_SQL = f"""
SELECT district, event_count, threshold,
       CASE WHEN epoch_us(alert_time) % 1000000 = 0 THEN strftime(alert_time, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(alert_time, '%Y-%m-%dT%H:%M:%S.%f') END AS "timestamp",
       severity
FROM ({STRICT_ALERTS_SQL})
"""

ALERT_TABLE_ROWS_SQL = f"""
SELECT district, alert_time, event_count, threshold, severity AS alert_severity_level
FROM ({STRICT_ALERTS_SQL})
"""

LATEST_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY alert_time DESC, district) AS INTEGER) AS rank,
       district, alert_time, event_count, threshold
FROM ({STRICT_ALERTS_SQL}) ORDER BY rank LIMIT 10
"""

DASHBOARD_LIVE_ALERTS_SQL = f"""
WITH newest AS (
  SELECT * FROM ({STRICT_ALERTS_SQL}) ORDER BY alert_time DESC, district LIMIT 10),
docs AS (
  SELECT district, alert_time, event_count, threshold,
         CASE WHEN epoch_us(alert_time) % 1000000 = 0 THEN strftime(alert_time, '%Y-%m-%dT%H:%M:%S')
              ELSE strftime(alert_time, '%Y-%m-%dT%H:%M:%S.%f') END AS ts
  FROM newest)
SELECT CAST(row_number() OVER (ORDER BY district, alert_time DESC) AS INTEGER) AS rank,
       district, ts AS "timestamp", event_count, threshold
FROM docs
"""

HOPPING_COUNTS_SQL = f"""
WITH v AS (SELECT district, "timestamp" FROM ({STRICT_VALID_EVENTS_SQL})),
starts AS (
  SELECT district, time_bucket(INTERVAL 1 MINUTE, "timestamp") - INTERVAL (k) MINUTE AS window_start
  FROM v, range(0, 5) AS r(k))
SELECT district, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS event_count
FROM starts GROUP BY ALL
"""

STREAM_MESSAGE_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM incident_feed) AS received,
       (SELECT count(*) FROM ({LENIENT_EVENT_DISTRICTS_SQL})) AS parsed,
       (SELECT count(*) FROM ({LENIENT_ALERTS_SQL})) AS alerted
"""

DISTRICT_ALERT_SUMMARY_SQL = f"""
SELECT district, CAST(alert_time AS DATE) AS day, count(*) AS alert_count, max(event_count) AS peak_count
FROM ({STRICT_ALERTS_SQL}) GROUP BY ALL
"""

DISTRICT_DAILY_TRAILING_PEAK_SQL = f"""
SELECT district, CAST(event_time AS DATE) AS day, max(window_count) AS peak_count
FROM ({DISTRICT_TRAILING_COUNTS_SQL}) GROUP BY ALL
"""

REJECTED_EVENT_REASONS_SQL = f"""
SELECT date_trunc('hour', "timestamp") AS hour, reason, count(*) AS message_count
FROM ({REJECTED_EVENTS_SQL}) GROUP BY ALL
"""

COMBINED_DISTRICT_COUNTS_SQL = f"""
WITH cases AS (
    SELECT DISTINCT district, case_number, 1 AS batch FROM incidents WHERE case_number IS NOT NULL
    UNION ALL
    SELECT DISTINCT district, case_number, 0 FROM ({STRICT_VALID_EVENTS_SQL}) events
    WHERE case_number NOT IN (SELECT case_number FROM incidents WHERE case_number IS NOT NULL)
)
SELECT district, sum(batch)::BIGINT AS batch_cases, sum(1 - batch)::BIGINT AS live_cases, count(*) AS total_cases
FROM cases GROUP BY district
"""
