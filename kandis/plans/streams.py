"""Streaming jobs run to the end of the available input, with the plant's settings.

Each job keeps its checkpoint and output under its job folder, so running it again
resumes where it stopped and processes only new files.  The returned frame is the
job's output table after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kandis.functions.duckdb_sql import quote
from kandis.operators.quality import DEFAULT_TARGETS
from kandis.plans.events import STEP_APPROVAL_STATE_SQL, WORKFLOW_STEP_STATE_SQL
from kandis.storage import job_folder
from kandis.streaming import activity, readings, workflow

TAIL_CONSUMERS = ["dashboard", "agent_hub"]
TAIL_SINCE = 1773532800.0  # 2026-03-15 00:00:00 UTC
IDLE_AFTER = 5.0
PAUSE_C = 2.0


def run_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.activity_log(spark, tables_dir, job_folder(spark, "activity_log", tables_dir))


def run_tail_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "tail_events", tables_dir)
    return activity.tail_events(spark, tables_dir, folder, TAIL_CONSUMERS, TAIL_SINCE)


def run_agent_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "agent_status_stream", tables_dir)
    return activity.agent_status_stream(spark, tables_dir, folder, IDLE_AFTER)


def run_readings_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.readings_stream_ingest(spark, tables_dir, job_folder(spark, "readings_stream_ingest", tables_dir))


def run_reading_alerts_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "reading_alerts_hourly_stream", tables_dir)
    return readings.reading_alerts_hourly_stream(spark, tables_dir, folder)


def run_temperature_escalation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = job_folder(spark, "temperature_escalation_stream", tables_dir)
    return readings.temperature_escalation_stream(spark, tables_dir, folder, PAUSE_C)


def run_workflow_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.workflow_state_stream(spark, tables_dir, job_folder(spark, "workflow_state_stream", tables_dir))


def run_approvals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workflow.approvals_stream(spark, tables_dir, job_folder(spark, "approvals_stream", tables_dir))


_UNIQUE_EVENTS = "(SELECT * FROM activity_events QUALIFY row_number() OVER (PARTITION BY seq) = 1)"

ACTIVITY_LOG_SQL = f"""
SELECT seq, CAST(make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AS TIMESTAMPTZ) AS ts,
       event_type, agent, detail, elapsed, data,
       printf('%02d:%02d:%02d', CAST(floor(timestamp) AS BIGINT) % 86400 // 3600,
              CAST(floor(timestamp) AS BIGINT) % 3600 // 60, CAST(floor(timestamp) AS BIGINT) % 60) AS time_str
FROM {_UNIQUE_EVENTS} e
"""

TAIL_EVENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS consumer, seq, timestamp, event_type, agent, detail FROM {_UNIQUE_EVENTS} e "
    f"WHERE timestamp >= {TAIL_SINCE}"
    for c in TAIL_CONSUMERS
)

AGENT_STATUS_STREAM_SQL = f"""
WITH c AS (SELECT max(timestamp) AS clock FROM activity_events),
s AS (
  SELECT agent, arg_max(struct_pack(event_type := event_type, ts := timestamp), struct_pack(ts := timestamp, seq := seq))
           FILTER (WHERE event_type IN ('agent_start', 'agent_end', 'error')) AS l
  FROM activity_events GROUP BY agent
)
SELECT agent,
       CASE WHEN l.event_type = 'agent_start' THEN 'working' WHEN l.event_type = 'error' THEN 'error'
            WHEN l.event_type = 'agent_end' AND (SELECT clock FROM c) - l.ts < {IDLE_AFTER} THEN 'done' ELSE 'idle' END AS status,
       l.ts AS status_ts
FROM s
"""

READINGS_STREAM_INGEST_SQL = """
SELECT min(id) AS id, line_id, timestamp, temperature_c, humidity_pct, weight_deviation_pct, viscosity,
       defect_rate_pct, status
FROM quality_metrics
WHERE line_id IN (SELECT id FROM production_lines)
GROUP BY line_id, timestamp, temperature_c, humidity_pct, weight_deviation_pct, viscosity, defect_rate_pct, status
"""

READING_ALERTS_HOURLY_STREAM_SQL = """
SELECT line_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE status = 'warning') AS warnings, count(*) FILTER (WHERE status = 'critical') AS criticals,
       CAST(sum(CAST(temperature_c AS DECIMAL(24,6))) AS DOUBLE) / count(temperature_c) AS avg_temperature
FROM quality_metrics GROUP BY 1, 2
"""

_TARGET_ROWS = ", ".join(f"({quote(k)}, {v})" for k, v in sorted(DEFAULT_TARGETS.items()))

TEMPERATURE_ESCALATION_STREAM_SQL = f"""
WITH t(line_type, target_c) AS (VALUES {_TARGET_ROWS}),
r AS (
  SELECT q.line_id, CAST(epoch(q.timestamp) AS BIGINT) AS s,
         abs(CAST(q.temperature_c AS DECIMAL(24,6)) - CAST(t.target_c AS DECIMAL(24,6))) > {PAUSE_C} AS dev
  FROM quality_metrics q JOIN production_lines l ON l.id = q.line_id JOIN t ON t.line_type = l.type
),
w AS (SELECT line_id, dev, (s // 300) * 300 - k * 300 AS ws FROM r, range(12) AS g(k))
SELECT line_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS readings, count(*) FILTER (WHERE dev) AS deviations, count(*) FILTER (WHERE dev) > 3 AS fluctuation
FROM w GROUP BY line_id, ws
"""

WORKFLOW_STATE_STREAM_SQL = WORKFLOW_STEP_STATE_SQL

APPROVALS_STREAM_SQL = STEP_APPROVAL_STATE_SQL
