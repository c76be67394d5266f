"""Quality jobs with the quality team's standard parameters.

The team reviews the newest 24 "hours" of readings per line (96 rows), anomalies
among the newest 48, line status since midnight three days before 2026-03-25, and
searches the document library for a fixed list of topics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kandis.functions.duckdb_sql import dec, match_expr, mean_hu, quote
from kandis.operators import drift, incidents
from kandis.operators import quality as ops
from kandis.operators import search
from kandis.sources.tables import Tables
from kandis.storage import job_folder

HOURS = 24
LOOKBACK, ANOMALY_LIMIT, TREND_THRESHOLD = 48, 10, 1.5
STATUS_AS_OF, STATUS_DAYS = "2026-03-25", 3
PAUSE_C, STOP_C = 2.0, 5.0
DRIFT_SINCE = dt.datetime(2026, 2, 1)
INCIDENT_GAP = 60  # minutes
SEARCH_PHRASES = [
    "Temperierung",
    "reinigung",
    "Allergen",
    "tion",
    "HACCP Kochstrecke",
    "zzzz Metalldetektor",
    "zzzz",
]
SEARCH_LIMIT = 3


def run_line_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first drift of every measurement since February from its level in January."""
    return drift.line_drift(Tables(spark, tables_dir).quality_metrics, DRIFT_SINCE)


def run_recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.recent_readings(t.quality_metrics, t.production_lines, HOURS)


def run_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reading_summary(run_recent_readings(spark, tables_dir))


def run_anomaly_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.anomaly_details(t.quality_metrics, t.production_lines, LOOKBACK, ANOMALY_LIMIT)


def run_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.anomaly_summary(t.quality_metrics, t.production_lines, LOOKBACK, TREND_THRESHOLD)


def run_lines_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.lines_status(t.production_lines, t.quality_metrics, STATUS_AS_OF, STATUS_DAYS)


def run_temperature_escalation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.temperature_escalation(
        t.quality_metrics, t.production_lines, ops.targets_frame(spark), PAUSE_C, STOP_C
    )


def run_quality_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per line: flagged readings at most an hour apart, and the orders they touch."""
    t = Tables(spark, tables_dir)
    return incidents.quality_incidents(
        t.quality_metrics, t.production_lines, t.production_orders, ops.targets_frame(spark), INCIDENT_GAP, PAUSE_C, STOP_C
    )


def run_batch_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release decision of every batch; quarantined ones are also written to a table of their own."""
    t, folder = Tables(spark, tables_dir), job_folder(spark, "batch_release", tables_dir)
    incidents.batch_release(t.production_orders, t.quality_metrics, t.products).write.mode("overwrite").parquet(f"{folder}/decisions")
    decisions = spark.read.parquet(f"{folder}/decisions")
    decisions.where("decision = 'quarantine'").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return decisions


def run_reading_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.reading_quantiles(Tables(spark, tables_dir).quality_metrics)


def run_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search.search_documents(t.quality_documents, search.phrases_frame(spark, SEARCH_PHRASES), SEARCH_LIMIT)


def run_search_documents_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return search.search_documents_fallback(
        t.quality_documents, search.phrases_frame(spark, SEARCH_PHRASES), SEARCH_LIMIT
    )


def _ranked(limit: int) -> str:
    return f"""(SELECT * FROM (
        SELECT q.*, row_number() OVER (PARTITION BY q.line_id ORDER BY q.timestamp DESC, q.id DESC) AS rn,
               l.name AS line_name, l.type AS line_type
        FROM quality_metrics q JOIN production_lines l ON q.line_id = l.id) x WHERE rn <= {limit})"""


RECENT_READINGS_SQL = f"""
SELECT id, line_id, CAST(rn AS INTEGER) AS rn, timestamp, temperature_c, humidity_pct, weight_deviation_pct,
       viscosity, defect_rate_pct, status, line_name, line_type
FROM {_ranked(HOURS * 4)} r
"""


def _rng(col: str, name: str, digits: int) -> str:
    return (
        f"CAST(round(min({dec(col)}), {digits}) AS DOUBLE) AS {name}_min, "
        f"CAST(round(max({dec(col)}), {digits}) AS DOUBLE) AS {name}_max, "
        f"{mean_hu(col, digits)} AS {name}_avg"
    )


READING_SUMMARY_SQL = f"""
SELECT line_id, count(*) AS readings_count,
       {_rng('temperature_c', 'temp', 1)}, {_rng('humidity_pct', 'humidity', 1)},
       {_rng('weight_deviation_pct', 'weight_dev', 2)},
       count(*) FILTER (WHERE status = 'warning') AS warnings,
       count(*) FILTER (WHERE status = 'critical') AS criticals
FROM {_ranked(HOURS * 4)} r GROUP BY line_id
"""

ANOMALY_DETAILS_SQL = f"""
SELECT id, line_id, CAST(rank AS INTEGER) AS rank, timestamp, status, temperature_c, humidity_pct,
       weight_deviation_pct, defect_rate_pct
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY rn) AS rank
      FROM {_ranked(LOOKBACK)} r WHERE status IN ('warning', 'critical')) f
WHERE rank <= {ANOMALY_LIMIT}
"""

ANOMALY_SUMMARY_SQL = f"""
WITH a AS (
  SELECT line_id, line_name,
         count(*) FILTER (WHERE rn <= {LOOKBACK} AND status IN ('warning', 'critical')) AS anomalies_found,
         count(*) AS n,
         sum(CASE WHEN rn <= 4 THEN {dec('temperature_c')} END) AS s1,
         coalesce(sum(CASE WHEN rn BETWEEN 5 AND 8 THEN {dec('temperature_c')} END), 0) AS s2,
         count(*) FILTER (WHERE rn BETWEEN 5 AND 8) AS c2
  FROM {_ranked(max(LOOKBACK, 8))} r GROUP BY line_id, line_name
), d AS (
  SELECT *, CASE WHEN c2 = 0 THEN s1 ELSE c2 * s1 - 4 * s2 END AS num,
            CASE WHEN c2 = 0 THEN 4 ELSE 4 * c2 END AS den
  FROM a
)
SELECT line_id, line_name, anomalies_found,
       CASE WHEN anomalies_found > 0 THEN 'Review SOP documentation for corrective actions'
            ELSE 'No anomalies detected' END AS recommendation,
       CASE WHEN n < 4 THEN 'stable'
            WHEN num > {TREND_THRESHOLD} * den THEN 'RISING — potential issue'
            WHEN -num > {TREND_THRESHOLD} * den THEN 'FALLING — potential issue'
            ELSE 'stable' END AS temperature_trend
FROM d
"""

LINES_STATUS_SQL = """
SELECT l.id, l.name, l.type, l.capacity_per_hour, l.status, l.efficiency_pct,
       coalesce(c.w, 0) AS recent_warnings, coalesce(c.c, 0) AS recent_criticals
FROM production_lines l LEFT JOIN (
  SELECT line_id, count(*) FILTER (WHERE status = 'warning') AS w, count(*) FILTER (WHERE status = 'critical') AS c
  FROM quality_metrics WHERE timestamp >= TIMESTAMP '2026-03-22 00:00:00' GROUP BY line_id
) c ON c.line_id = l.id
"""

_TARGET_ROWS = ", ".join(f"({quote(k)}, {v})" for k, v in sorted(ops.DEFAULT_TARGETS.items()))

TEMPERATURE_ESCALATION_SQL = f"""
WITH t(line_type, target_c) AS (VALUES {_TARGET_ROWS}),
r AS (
  SELECT q.id, q.line_id, q.timestamp,
         {dec('q.temperature_c')} - {dec('t.target_c')} AS dev
  FROM quality_metrics q JOIN production_lines l ON q.line_id = l.id JOIN t ON t.line_type = l.type
), a AS (
  SELECT id, line_id, timestamp, CAST(dev AS DOUBLE) AS deviation,
         CASE WHEN abs(dev) > {STOP_C} THEN 'STOP' WHEN abs(dev) > {PAUSE_C} THEN 'PAUSE' ELSE 'OK' END AS action
  FROM r
)
SELECT id, line_id, timestamp, deviation, action,
       CAST(sum(CASE WHEN action <> 'OK' THEN 1 ELSE 0 END) OVER (
         PARTITION BY line_id ORDER BY CAST(epoch(timestamp) AS BIGINT)
         RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) AS BIGINT) AS deviations_last_hour,
       sum(CASE WHEN action <> 'OK' THEN 1 ELSE 0 END) OVER (
         PARTITION BY line_id ORDER BY CAST(epoch(timestamp) AS BIGINT)
         RANGE BETWEEN 3599 PRECEDING AND CURRENT ROW) > 3 AS fluctuation
FROM a
"""

_MADE = "status IN ('in_progress', 'completed')"

QUALITY_INCIDENTS_SQL = f"""
WITH t(line_type, target_c) AS (VALUES {_TARGET_ROWS}),
f AS (
  SELECT *, coalesce(timestamp > lag(timestamp) OVER (PARTITION BY line_id ORDER BY timestamp) + INTERVAL {INCIDENT_GAP} MINUTE, true) AS begins
  FROM quality_metrics WHERE status IN ('warning', 'critical')
), n AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY line_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS incident FROM f
), i AS (
  SELECT n.line_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) FILTER (WHERE n.status = 'warning') AS warnings,
         count(*) FILTER (WHERE n.status = 'critical') AS criticals, max(t.target_c) AS target_c,
         max(abs({dec('temperature_c')} - {dec('t.target_c')})) AS dev
  FROM n LEFT JOIN production_lines l ON l.id = n.line_id LEFT JOIN t ON t.line_type = l.type GROUP BY n.line_id, incident
)
SELECT line_id, started_at, ended_at, warnings, criticals, CAST(dev AS DOUBLE) AS max_deviation,
       CASE WHEN target_c IS NULL THEN NULL WHEN dev > {STOP_C} THEN 'STOP' WHEN dev > {PAUSE_C} THEN 'PAUSE' ELSE 'OK' END AS action,
       (SELECT count(*) FROM production_orders o WHERE o.line_id = i.line_id AND o.{_MADE}
        AND o.start_date <= CAST(i.ended_at AS DATE) AND o.end_date >= CAST(i.started_at AS DATE)) AS affected_orders
FROM i
"""

BATCH_RELEASE_SQL = f"""
WITH b AS (
  SELECT o.id AS order_id, o.quantity, o.product_id, count(q.line_id) AS readings,
         count(*) FILTER (WHERE q.status = 'warning') AS warnings, count(*) FILTER (WHERE q.status = 'critical') AS criticals,
         CAST(sum({dec('q.defect_rate_pct')}) AS DOUBLE) / count(q.defect_rate_pct) AS mean_defect_pct
  FROM (SELECT *, row_number() OVER () AS n FROM production_orders WHERE {_MADE}) o
  LEFT JOIN quality_metrics q ON q.line_id = o.line_id AND CAST(q.timestamp AS DATE) BETWEEN o.start_date AND o.end_date
  GROUP BY o.n, o.id, o.quantity, o.product_id
)
SELECT order_id, readings, warnings, criticals,
       CASE WHEN criticals > 0 THEN 'quarantine' WHEN warnings > 0 THEN 'review' WHEN readings > 0 THEN 'accept' END AS decision,
       mean_defect_pct, b.quantity * mean_defect_pct / 100 AS expected_scrap, b.quantity * mean_defect_pct / 100 * p.unit_cost AS scrap_cost
FROM b LEFT JOIN products p ON p.id = b.product_id
"""

_PHRASE_ROWS = ", ".join(f"({i}, {quote(p)})" for i, p in enumerate(SEARCH_PHRASES, start=1))

_DIRECT_HITS = f"""
WITH p(query_id, query) AS (VALUES {_PHRASE_ROWS}),
h AS (
  SELECT p.query_id, d.id AS doc_id, d.title, d.category, substring(d.content, 1, 2000) AS content,
         CASE WHEN {match_expr('d.title', 'p.query')} THEN 1 ELSE 2 END AS rk
  FROM quality_documents d JOIN p ON {match_expr('d.title', 'p.query')} OR {match_expr('d.content', 'p.query')}
), direct AS (
  SELECT query_id, doc_id, CAST(position AS INTEGER) AS position, title, category, content
  FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY rk, doc_id) AS position FROM h) x
  WHERE position <= {SEARCH_LIMIT}
)"""

SEARCH_DOCUMENTS_SQL = f"""{_DIRECT_HITS}
SELECT * FROM direct
"""

SEARCH_DOCUMENTS_FALLBACK_SQL = f"""{_DIRECT_HITS},
missing AS (SELECT * FROM p WHERE query_id NOT IN (SELECT query_id FROM direct)),
parts AS (
  SELECT query_id, string_split_regex(regexp_replace(query, '^\\s+|\\s+$', '', 'g'), '\\s+') AS parts FROM missing
), words AS (
  SELECT query_id, pos, parts[pos] AS word
  FROM (SELECT query_id, parts, unnest(generate_series(1, len(parts))) AS pos FROM parts) x
  WHERE length(parts[pos]) > 3
), wh AS (
  SELECT w.query_id, w.pos, w.word, d.id AS doc_id, d.title, d.category, substring(d.content, 1, 2000) AS content
  FROM quality_documents d JOIN words w ON {match_expr('d.title', 'w.word')} OR {match_expr('d.content', 'w.word')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id, pos ORDER BY doc_id) AS position,
         min(pos) OVER (PARTITION BY query_id) AS first_pos
  FROM wh
)
SELECT query_id, doc_id, position, CAST(NULL AS VARCHAR) AS matched_word, title, category, content FROM direct
UNION ALL
SELECT query_id, doc_id, CAST(position AS INTEGER), word, title, category, content
FROM ranked WHERE pos = first_pos AND position <= {SEARCH_LIMIT}
"""
