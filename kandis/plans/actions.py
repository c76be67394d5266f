"""Action jobs: purchase orders for reorder alerts and material shortfalls,
production runs for feasible requests and notifications for lines with issues.

Each job appends its records to its outbox table and returns them.  A record is new
unless an equal one is there already, so running a job again adds nothing, while a line
that turns from warning to critical is reported again.  All jobs write what they did to
one action log, with the columns of the activity log and the whole record as ``data``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.functions.duckdb_sql import hex_id, quote
from kandis.functions.times import utc
from kandis.operators import actions as ops
from kandis.operators import supply
from kandis.operators.dashboard import line_health
from kandis.operators.events import activity_log_rows, unique_events
from kandis.plans import dashboard as dash
from kandis.plans import planning
from kandis.storage import append_new, materialize, record_folder
from kandis.plans.streams import ACTIVITY_LOG_SQL
from kandis.plans.supply import REORDER_ALERTS_SQL, REQUEST_NEEDS_CTE
from kandis.sources.tables import Tables


def _publish(spark: SparkSession, job: str, tables_dir: str, records: DataFrame) -> None:
    keyed = ops.with_record_key(records)
    append_new(spark, keyed, record_folder(spark, job, tables_dir))
    if "detail" in records.columns:
        append_new(spark, ops.action_events(keyed, F.current_timestamp()), record_folder(spark, "action_log", tables_dir))


def purchase_orders_from(t: Tables) -> DataFrame:
    alerts = supply.reorder_alerts(t.raw_materials, t.suppliers, 1.5)
    return ops.purchase_orders(ops.purchase_requests_from_alerts(alerts, t.raw_materials))


def run_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(spark, purchase_orders_from(Tables(spark, tables_dir)))
    _publish(spark, "purchase_orders", tables_dir, records)
    return records


def shortfall_orders_from(spark: SparkSession, t: Tables) -> DataFrame:
    bom = supply.bom_frame(spark)
    avail = supply.stocked_lines(t.production_requests, t.products, t.raw_materials, bom)
    return ops.shortfall_purchase_orders(avail, t.suppliers, bom)


def run_shortfall_purchase_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(spark, shortfall_orders_from(spark, Tables(spark, tables_dir)))
    _publish(spark, "shortfall_purchase_orders", tables_dir, records)
    return records


def scheduled_runs_from(spark: SparkSession, t: Tables) -> DataFrame:
    verdicts = planning.feasibility_from(spark, t)
    runs = ops.runs_from_verdicts(
        verdicts, t.production_requests, t.products, t.production_lines, F.lit(planning.AS_OF).cast("date")
    )
    return ops.scheduled_production(runs)


def run_scheduled_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(spark, scheduled_runs_from(spark, Tables(spark, tables_dir)))
    _publish(spark, "scheduled_production", tables_dir, records)
    return records.drop("detail")


def notifications_from(t: Tables) -> DataFrame:
    overview = dash.quality_overview_from(t)
    return ops.notification_outbox(overview, line_health(overview))


def run_notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = materialize(spark, notifications_from(Tables(spark, tables_dir)))
    _publish(spark, "notification_outbox", tables_dir, records)
    return records


def factory_activity_from(spark: SparkSession, t: Tables) -> DataFrame:
    """The agents' log and the records of all four action jobs as rows of one feed."""
    ts = utc(f"{planning.AS_OF} 00:00:00")
    shortfalls = shortfall_orders_from(spark, t).withColumn("detail", ops.purchase_text())
    feeds = [
        ops.feed_of_agents(activity_log_rows(unique_events(t.activity_events))),
        ops.feed_of_actions(purchase_orders_from(t), "purchase_orders", "purchase_order", ts),
        ops.feed_of_actions(shortfalls, "shortfall_purchase_orders", "purchase_order", ts),
        ops.feed_of_actions(scheduled_runs_from(spark, t), "scheduled_production", "schedule_production", ts),
        ops.feed_of_actions(notifications_from(t), "notification_outbox", "send_notification", ts),
    ]
    return reduce(DataFrame.unionByName, feeds)


def run_factory_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append agent events and actions to one log; rows that it has already are left out."""
    feed = factory_activity_from(spark, Tables(spark, tables_dir))
    # An agent's event never changes, while an action that does is a new record.
    content = F.when(F.col("source") != "agents", F.to_json(F.struct("detail", F.map_entries("data").alias("data"))))
    key = F.sha2(F.concat_ws("/", "source", "record_id", "material_id", content), 256)
    path = record_folder(spark, "factory_activity_log", tables_dir)
    append_new(spark, feed.withColumn("record_key", key), path)
    return spark.read.parquet(path).drop("record_key")


NOTIFICATION_OUTBOX_SQL = f"""
SELECT line_id AS request_id, 'quality-team' AS recipient, 'Line health: ' || line_name AS subject,
       line_name || ' is ' || health || ': ' || CAST(criticals AS VARCHAR) || ' critical and '
         || CAST(warnings AS VARCHAR) || ' warning readings' AS message,
       CASE WHEN health = 'critical' THEN 'high' ELSE 'normal' END AS priority,
       '📧 Notification sent to quality-team: "Line health: ' || line_name || '" ['
         || CASE WHEN health = 'critical' THEN 'high' ELSE 'normal' END || ']' AS detail
FROM (SELECT *, CASE WHEN criticals > 0 THEN 'critical' WHEN warnings > 0 THEN 'warning' ELSE 'ok' END AS health
      FROM ({dash.QUALITY_OVERVIEW_SQL}) o) h
WHERE warnings > 0 OR criticals > 0
"""


PURCHASE_ORDERS_SQL = f"""
WITH a AS ({REORDER_ALERTS_SQL}),
r AS (
  SELECT a.material_id AS request_id, a.name AS material, m.reorder_point AS quantity, m.unit,
         a.supplier_name AS supplier, CASE WHEN a.urgency = 'CRITICAL' THEN 'critical' ELSE 'standard' END AS urgency
  FROM a JOIN raw_materials m ON m.id = a.material_id
)
SELECT request_id, 'PO-' || {hex_id('request_id')} AS po_number, material, quantity, unit, supplier, urgency,
       '📋 Purchase Order PO-' || {hex_id('request_id')} || ' created: ' || format('{{:,.0f}}', quantity) || ' ' || unit
         || ' ' || material || ' from ' || coalesce(supplier, 'None') || ' [' || urgency || ']' AS detail
FROM r
"""

_MATERIAL_NOS = ", ".join(
    f"({quote(m)}, {i})" for i, m in enumerate(sorted({row[1] for row in supply.DEFAULT_BOM}), start=1)
)

SHORTFALL_PURCHASE_ORDERS_SQL = f"""
WITH {REQUEST_NEEDS_CTE},
nos(material, material_no) AS (VALUES {_MATERIAL_NOS})
SELECT a.request_id, a.material_id, 'PO-' || {hex_id('a.request_id * 32 + nos.material_no')} AS po_number,
       a.stock_name AS material, a.gap AS quantity, a.unit, s.name AS supplier, 'standard' AS urgency
FROM avail a JOIN nos USING (material) LEFT JOIN suppliers s ON s.id = a.supplier_id
WHERE NOT a.sufficient
"""

SCHEDULED_PRODUCTION_SQL = f"""
WITH v AS ({planning.PRODUCTION_FEASIBILITY_SQL}),
fl AS (SELECT type, arg_min(name, id) AS line_name FROM production_lines WHERE status = 'running' GROUP BY type)
SELECT v.request_id, 'PROD-' || {hex_id('v.request_id')} AS order_number, p.name AS product_name, r.quantity,
       fl.line_name, DATE '{planning.AS_OF}' AS start_date, v.finish_date AS end_date, 'high' AS priority
FROM v JOIN production_requests r USING (request_id) JOIN fl ON fl.type = r.line_type
JOIN products p ON p.id = v.product_id
WHERE v.verdict = 'GO'
"""


def _feed_sql(source: str, action: str, records: str, detail: str, material: str = "NULL") -> str:
    payload = ", ".join(f"'{name}': CAST({column} AS VARCHAR)" for name, column in ops.ACTION_PAYLOADS[action].items())
    return f"""
SELECT '{source}', request_id, CAST({material} AS BIGINT), TIMESTAMPTZ '{planning.AS_OF} 00:00:00+00', 'action_executed', 'System',
       {detail}, CAST(NULL AS DOUBLE), MAP {{'action': '{action}', {payload}}}
FROM ({records}) r"""


_PURCHASE_TEXT = (
    "'📋 Purchase Order ' || po_number || ' created: ' || format('{:,.0f}', quantity) || ' ' || unit || ' ' || material "
    "|| ' from ' || coalesce(supplier, 'None') || ' [' || urgency || ']'"
)
_RUN_TEXT = (
    "'🏭 Production Order ' || order_number || ': ' || format('{:,}', quantity) || ' × ' || product_name || ' on ' || line_name "
    "|| ' (' || CAST(start_date AS VARCHAR) || ' → ' || CAST(end_date AS VARCHAR) || ') [' || priority || ']'"
)

FACTORY_ACTIVITY_LOG_SQL = "\nUNION ALL".join([
    f"""SELECT 'agents' AS source, seq AS record_id, CAST(NULL AS BIGINT) AS material_id, ts, event_type, agent, detail, elapsed, data
FROM ({ACTIVITY_LOG_SQL}) a""",
    _feed_sql("purchase_orders", "purchase_order", PURCHASE_ORDERS_SQL, "detail"),
    _feed_sql("shortfall_purchase_orders", "purchase_order", SHORTFALL_PURCHASE_ORDERS_SQL, _PURCHASE_TEXT, "material_id"),
    _feed_sql("scheduled_production", "schedule_production", SCHEDULED_PRODUCTION_SQL, _RUN_TEXT),
    _feed_sql("notification_outbox", "send_notification", NOTIFICATION_OUTBOX_SQL, "detail"),
])
