"""Planning jobs for the planners' reporting day, 2026-03-26.

Committed demand is taken up to 2026-04-01; requests are checked against the
default bill of materials, running lines, open orders and critical readings of the
three days before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kandis.functions.duckdb_sql import dec
from kandis.operators import delivery, demand, scheduling, selection, stock
from kandis.operators import planning as ops
from kandis.operators.supply import bom_frame
from kandis.storage import job_folder
from kandis.plans.supply import REQUEST_NEEDS_CTE
from kandis.sources.tables import Tables

AS_OF = "2026-03-26"
COMMIT_DUE = "2026-04-01"
HOURS_PER_DAY = 24
CRITICAL_DAYS = 3
SELECTION_DAYS = 91
SIMULATED_UNTIL = dt.date(2026, 6, 30)


def run_open_commitments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.open_commitments(t.production_orders, t.products, COMMIT_DUE, None)


def run_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_conflicts(t.production_requests, t.production_lines, t.production_orders, AS_OF)


def run_line_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.line_capacity(t.production_requests, t.production_lines, HOURS_PER_DAY)


def run_order_material_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.order_material_plan(t.production_orders, t.products, t.raw_materials, bom_frame(spark))


UTILISATION_DAYS = 35


def run_line_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load against capacity per running line and day for the five weeks from the
    reporting day."""
    t = Tables(spark, tables_dir)
    start = dt.date.fromisoformat(AS_OF)
    end = start + dt.timedelta(days=UTILISATION_DAYS - 1)
    return ops.line_utilisation(t.production_orders, t.production_lines, start, end, HOURS_PER_DAY)


def run_reorder_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to order, how much and by when, for the materials open orders need."""
    t = Tables(spark, tables_dir)
    plan = ops.order_material_plan(t.production_orders, t.products, t.raw_materials, bom_frame(spark))
    return ops.reorder_plan(plan, t.raw_materials, t.suppliers, AS_OF)


def run_supplier_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers ranked by the open-order need that depends on them."""
    t = Tables(spark, tables_dir)
    plan = ops.order_material_plan(t.production_orders, t.products, t.raw_materials, bom_frame(spark))
    return ops.supplier_risk(plan, t.raw_materials, t.suppliers)


def run_line_downtime_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders waiting on lines in maintenance or stopped, and the spare capacity."""
    t = Tables(spark, tables_dir)
    return ops.line_downtime_impact(t.production_orders, t.production_lines, AS_OF, HOURS_PER_DAY)


FORECAST_MONTHS = {"forecast": dt.date(2026, 4, 1), "backtest": dt.date(2025, 4, 1)}


def run_demand_vs_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which forecast demand exceeds the running lines, and the same for last year."""
    t = Tables(spark, tables_dir)
    return demand.demand_vs_capacity(t.sales_history, t.products, t.production_lines, FORECAST_MONTHS, HOURS_PER_DAY)


def run_delivery_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery dates with all requests accepted; writes the plan, replacing the last one."""
    t, out = Tables(spark, tables_dir), job_folder(spark, "delivery_plan", tables_dir) + "/plan"
    delivery.delivery_plan(
        t.production_requests, t.products, t.raw_materials, t.production_lines, t.production_orders, bom_frame(spark),
        dt.date.fromisoformat(AS_OF), HOURS_PER_DAY,
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_line_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A line and dates for every request; writes the schedule, replacing the last one."""
    t, out = Tables(spark, tables_dir), job_folder(spark, "line_schedule", tables_dir) + "/schedule"
    scheduling.line_schedule(
        t.production_requests, t.products, t.raw_materials, t.production_lines, t.production_orders, bom_frame(spark),
        dt.date.fromisoformat(AS_OF), HOURS_PER_DAY,
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_request_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests to accept for the highest margin with today's stock and a quarter's line time."""
    t, bom = Tables(spark, tables_dir), bom_frame(spark)
    available = selection.resources(
        t.raw_materials, t.production_lines, t.production_orders, bom, dt.date.fromisoformat(AS_OF), SELECTION_DAYS, HOURS_PER_DAY
    )
    return selection.select_requests(t.production_requests, t.products, available, bom)


def run_stock_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every material's stock per day until the end of June; writes the purchases it needs too."""
    t, out = Tables(spark, tables_dir), job_folder(spark, "stock_simulation", tables_dir)
    stock.stock_simulation(
        t.production_orders, t.products, t.raw_materials, bom_frame(spark), dt.date.fromisoformat(AS_OF), SIMULATED_UNTIL
    ).write.mode("overwrite").parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    stock.purchases(days).write.mode("overwrite").parquet(f"{out}/purchases")
    return days.drop("arrival")


def feasibility_from(spark: SparkSession, t: Tables) -> DataFrame:
    return ops.production_feasibility(
        t.production_requests, t.products, t.raw_materials, t.production_lines, t.production_orders,
        t.quality_metrics, bom_frame(spark), AS_OF, CRITICAL_DAYS, HOURS_PER_DAY,
    )


def run_production_feasibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the verdicts to the job's results table (replacing the last run) and
    returns the table as written."""
    out = job_folder(spark, "production_feasibility", tables_dir) + "/verdicts"
    feasibility_from(spark, Tables(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_OPEN = "status IN ('planned', 'in_progress')"

OPEN_COMMITMENTS_SQL = f"""
SELECT o.product_id, p.name AS product_name, p.season, count(*) AS open_orders, CAST(sum(o.quantity) AS BIGINT) AS open_units
FROM production_orders o JOIN products p ON p.id = o.product_id
WHERE o.{_OPEN} AND o.start_date <= DATE '{COMMIT_DUE}'
GROUP BY 1, 2, 3
"""

ORDER_CONFLICTS_SQL = f"""
WITH rl AS (SELECT id AS line_id, type FROM production_lines WHERE status = 'running'),
pairs AS (SELECT r.request_id, rl.line_id, r.due_date FROM production_requests r JOIN rl ON rl.type = r.line_type),
o AS (SELECT * FROM production_orders WHERE {_OPEN} AND end_date >= start_date AND end_date >= DATE '{AS_OF}')
SELECT p.request_id, p.line_id, count(o.id) AS conflicts,
       CAST(coalesce(sum(CASE WHEN o.id IS NOT NULL THEN datediff('day', greatest(o.start_date, DATE '{AS_OF}'), least(o.end_date, p.due_date)) + 1 END), 0) AS BIGINT) AS overlap_days
FROM pairs p LEFT JOIN o ON o.line_id = p.line_id AND o.start_date <= p.due_date
GROUP BY 1, 2
"""

_RATE = """rate AS (
  SELECT type, count(*) AS n, sum(CAST(capacity_per_hour AS HUGEINT) * CAST(round(efficiency_pct * 1000000) AS HUGEINT)) AS r8
  FROM production_lines WHERE status = 'running' GROUP BY type
)"""

LINE_CAPACITY_SQL = f"""
WITH {_RATE}
SELECT r.request_id, r.line_type, coalesce(rate.n, 0) AS running_lines, CAST(rate.r8 AS DOUBLE) / 100000000 AS rate,
       CAST(CASE WHEN rate.r8 > 0 THEN (CAST(r.quantity AS HUGEINT) * 100000000 + rate.r8 * {HOURS_PER_DAY} - 1)
            // (rate.r8 * {HOURS_PER_DAY}) END AS BIGINT) AS days
FROM production_requests r LEFT JOIN rate ON rate.type = r.line_type
"""

ORDER_MATERIAL_PLAN_SQL = f"""
WITH open_requests AS (
  SELECT id AS request_id, '' AS product_name, product_id, quantity, CAST(NULL AS VARCHAR) AS line_type,
         start_date AS due_date
  FROM production_orders WHERE {_OPEN} AND product_id IN (SELECT id FROM products)
),
{REQUEST_NEEDS_CTE.replace("production_requests", "open_requests")},
daily AS (
  SELECT st.material_id, n.due_date AS day,
         coalesce(sum(n.wneed), 0) AS dw,
         coalesce(sum(CASE WHEN n.factor_per_kg IS NULL THEN CAST(n.quantity AS DOUBLE) / n.units_per_pack END), 0) AS dp
  FROM need n JOIN st ON st.material = n.material GROUP BY 1, 2
),
run AS (
  SELECT *, sum(dw) OVER (PARTITION BY material_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS cw,
            sum(dp) OVER (PARTITION BY material_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS cp
  FROM daily
)
SELECT r.material_id, m.name, CAST(sum(r.dw) AS DOUBLE) + sum(r.dp) AS total_need, m.current_stock,
       min(CASE WHEN CAST(m.current_stock AS DOUBLE) - CAST(r.cw AS DOUBLE) - r.cp < 0 THEN r.day END) AS stockout_date,
       min(CASE WHEN CAST(m.current_stock AS DOUBLE) - CAST(r.cw AS DOUBLE) - r.cp < 0 THEN r.day END) - m.lead_time_days AS order_by_date
FROM run r JOIN raw_materials m ON m.id = r.material_id
GROUP BY r.material_id, m.name, m.current_stock, m.lead_time_days
"""

PRODUCTION_FEASIBILITY_SQL = f"""
WITH {REQUEST_NEEDS_CTE}, {_RATE},
lines_n AS (SELECT request_id, count(*) AS n FROM need GROUP BY 1),
found AS (
  SELECT request_id, count(*) AS n, count(*) FILTER (WHERE NOT sufficient) AS short,
         max(lead_time_days) FILTER (WHERE NOT sufficient) AS lead
  FROM avail GROUP BY 1
),
cap AS (
  SELECT r.request_id, r.line_type, r.due_date, coalesce(rate.n, 0) AS running_lines,
         CASE WHEN rate.r8 > 0 THEN (CAST(r.quantity AS HUGEINT) * 100000000 + rate.r8 * {HOURS_PER_DAY} - 1)
              // (rate.r8 * {HOURS_PER_DAY}) END AS days
  FROM production_requests r LEFT JOIN rate ON rate.type = r.line_type
),
base AS (
  SELECT c.*, rq.product_id,
         CASE WHEN rq.product_id IS NOT NULL THEN CAST(coalesce(found.short, 0) AS INTEGER) END AS short_materials,
         CASE WHEN rq.product_id IS NOT NULL THEN CAST(coalesce(lines_n.n, 0) - coalesce(found.n, 0) AS INTEGER) END AS materials_missing,
         CASE WHEN rq.product_id IS NOT NULL THEN DATE '{AS_OF}' + CAST(coalesce(found.lead, 0) + c.days AS INTEGER) END AS finish_date
  FROM cap c LEFT JOIN rq USING (request_id) LEFT JOIN lines_n USING (request_id) LEFT JOIN found USING (request_id)
),
rl AS (SELECT id AS line_id, type FROM production_lines WHERE status = 'running'),
oo AS (SELECT o.*, rl.type FROM production_orders o JOIN rl ON rl.line_id = o.line_id
       WHERE o.{_OPEN} AND o.end_date >= o.start_date),
conf AS (
  SELECT b.request_id, count(*) AS c FROM base b
  JOIN oo ON oo.type = b.line_type AND oo.start_date <= b.finish_date AND oo.end_date >= DATE '{AS_OF}'
  GROUP BY 1
),
crit AS (
  SELECT rl.type, count(*) AS c FROM quality_metrics q JOIN rl ON rl.line_id = q.line_id
  WHERE q.status = 'critical' AND q.timestamp >= TIMESTAMP '2026-03-23 00:00:00' GROUP BY 1
),
com AS (
  SELECT b.request_id, sum(o.quantity) AS u FROM base b
  JOIN production_orders o ON o.product_id = b.product_id AND o.{_OPEN} AND o.start_date <= b.due_date
  GROUP BY 1
),
v AS (
  SELECT b.*, CASE WHEN b.running_lines = 0 THEN 0 WHEN b.finish_date IS NULL THEN NULL ELSE coalesce(conf.c, 0) END AS conflicts,
         coalesce(crit.c, 0) AS recent_criticals,
         CASE WHEN b.product_id IS NOT NULL THEN coalesce(com.u, 0) END AS committed_units
  FROM base b LEFT JOIN conf USING (request_id) LEFT JOIN crit ON crit.type = b.line_type LEFT JOIN com USING (request_id)
)
SELECT request_id, product_id,
       CASE WHEN product_id IS NULL OR materials_missing > 0 OR running_lines = 0 OR finish_date > due_date THEN 'NO-GO'
            WHEN short_materials > 0 OR conflicts > 0 OR recent_criticals > 0 THEN 'CONDITIONAL' ELSE 'GO' END AS verdict,
       finish_date, CAST(days AS BIGINT) AS days, short_materials, materials_missing,
       CAST(conflicts AS BIGINT) AS conflicts, CAST(recent_criticals AS BIGINT) AS recent_criticals,
       CAST(committed_units AS BIGINT) AS committed_units
FROM v
"""

LINE_UTILISATION_SQL = f"""
WITH rl AS (SELECT id AS line_id, name AS line_name, capacity_per_hour, efficiency_pct FROM production_lines
            WHERE status = 'running'),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{AS_OF}', DATE '{AS_OF}' + {UTILISATION_DAYS - 1}, INTERVAL 1 DAY) g(d)),
o AS (SELECT line_id, start_date, end_date, quantity FROM production_orders
      WHERE {_OPEN} AND end_date >= start_date),
load AS (
  SELECT o.line_id, days.day,
         sum(CAST(o.quantity AS DOUBLE) / (datediff('day', o.start_date, o.end_date) + 1)) AS planned
  FROM o JOIN days ON days.day BETWEEN o.start_date AND o.end_date GROUP BY 1, 2
)
SELECT rl.line_id, rl.line_name, days.day,
       round(coalesce(load.planned, 0), 2) AS planned_units,
       CAST(round(CAST(rl.capacity_per_hour AS DECIMAL(24,6)) * CAST(rl.efficiency_pct AS DECIMAL(24,6)) * 0.24, 1) AS DOUBLE) AS capacity_units,
       round(coalesce(load.planned, 0) * 100 / (rl.capacity_per_hour * rl.efficiency_pct * 0.24), 2) AS utilisation_pct,
       coalesce(load.planned, 0) > rl.capacity_per_hour * rl.efficiency_pct * 0.24 AS over_booked
FROM rl CROSS JOIN days LEFT JOIN load ON load.line_id = rl.line_id AND load.day = days.day
"""

REORDER_PLAN_SQL = f"""
WITH p AS ({ORDER_MATERIAL_PLAN_SQL}),
q AS (
  SELECT p.*, m.unit, m.reorder_point, m.unit_cost, m.supplier_id,
         greatest(CAST(p.total_need AS DECIMAL(24,6)) + CAST(m.reorder_point AS DECIMAL(24,6))
                  - CAST(p.current_stock AS DECIMAL(24,6)), 0) AS qty
  FROM p JOIN raw_materials m ON m.id = p.material_id
)
SELECT q.material_id, q.name, q.unit, CAST(round(q.qty, 1) AS DOUBLE) AS order_quantity,
       CAST(round(q.qty * CAST(q.unit_cost AS DECIMAL(24,6)), 2) AS DOUBLE) AS estimated_cost,
       q.stockout_date, q.order_by_date,
       CASE WHEN q.order_by_date IS NULL THEN 'none' WHEN q.order_by_date < DATE '{AS_OF}' THEN 'overdue'
            WHEN q.order_by_date <= DATE '{AS_OF}' + 7 THEN 'due' ELSE 'planned' END AS urgency,
       s.name AS supplier_name, s.reliability_score
FROM q LEFT JOIN suppliers s ON s.id = q.supplier_id
"""

SUPPLIER_RISK_SQL = f"""
WITH p AS ({ORDER_MATERIAL_PLAN_SQL}),
per AS (
  SELECT m.supplier_id, count(*) AS materials,
         sum(round(CAST(m.current_stock AS DECIMAL(24,6)) * CAST(m.unit_cost AS DECIMAL(24,6)), 2)) AS stock_value,
         sum(CAST(p.total_need AS DECIMAL(24,6)) * CAST(m.unit_cost AS DECIMAL(24,6))) AS need_value,
         count(p.stockout_date) AS running_out
  FROM raw_materials m LEFT JOIN p ON p.material_id = m.id GROUP BY m.supplier_id
), r AS (
  SELECT per.*, s.name AS supplier_name, s.reliability_score,
         CAST(round(coalesce(need_value, 0) * (1 - CAST(s.reliability_score AS DECIMAL(24,6))), 2) AS DOUBLE) AS risk_score
  FROM per JOIN suppliers s ON s.id = per.supplier_id
)
SELECT supplier_id, CAST(row_number() OVER (ORDER BY risk_score DESC, supplier_id) AS INTEGER) AS position,
       supplier_name, reliability_score, materials, CAST(stock_value AS DOUBLE) AS stock_value,
       CAST(round(coalesce(need_value, 0), 2) AS DOUBLE) AS open_need_value, running_out, risk_score
FROM r
"""

LINE_DOWNTIME_IMPACT_SQL = f"""
WITH {_RATE},
w AS (SELECT line_id, count(*) AS n, sum(quantity) AS u FROM production_orders
      WHERE {_OPEN} AND end_date >= DATE '{AS_OF}' GROUP BY 1)
SELECT l.id AS line_id, l.name AS line_name, l.type, l.status, coalesce(w.n, 0) AS open_orders,
       CAST(coalesce(w.u, 0) AS BIGINT) AS open_units, coalesce(rate.n, 0) AS alternative_lines,
       CAST(rate.r8 AS DOUBLE) / 100000000 AS alternative_rate,
       CAST(CASE WHEN rate.r8 > 0 THEN (CAST(coalesce(w.u, 0) AS HUGEINT) * 100000000 + rate.r8 * {HOURS_PER_DAY} - 1)
            // (rate.r8 * {HOURS_PER_DAY}) END AS BIGINT) AS days_to_absorb
FROM production_lines l LEFT JOIN w ON w.line_id = l.id LEFT JOIN rate ON rate.type = l.type
WHERE l.status <> 'running'
"""

_QUEUE = "ORDER BY due_date, request_id"

DELIVERY_PLAN_SQL = f"""
WITH {REQUEST_NEEDS_CTE}, {_RATE},
p AS (
  SELECT rq.*, rate.r8 * {HOURS_PER_DAY} AS daily FROM rq JOIN rate ON rate.type = rq.line_type
  WHERE rate.r8 > 0 AND rq.quantity > 0
    AND rq.request_id NOT IN (SELECT request_id FROM need WHERE material NOT IN (SELECT material FROM st))
),
booked AS (
  SELECT l.type, sum(o.quantity) AS u FROM production_orders o JOIN production_lines l ON l.id = o.line_id
  WHERE l.status = 'running' AND o.{_OPEN} GROUP BY 1
),
q AS (
  SELECT p.request_id, p.due_date, (CAST(p.quantity AS HUGEINT) * 100000000 + daily - 1) // daily AS days,
         (CAST(coalesce(b.u, 0) + sum(p.quantity) OVER (PARTITION BY line_type {_QUEUE}) AS HUGEINT) * 100000000 + daily - 1) // daily AS line_days
  FROM p LEFT JOIN booked b ON b.type = p.line_type
),
m AS (
  SELECT request_id, due_date, material_id, current_stock, lead_time_days, coalesce(sum(wneed), 0) AS w,
         coalesce(sum(CASE WHEN factor_per_kg IS NULL THEN CAST(quantity AS DOUBLE) / units_per_pack END), 0) AS k
  FROM need JOIN st USING (material) WHERE request_id IN (SELECT request_id FROM p) GROUP BY ALL
),
c AS (
  SELECT *, CAST(sum(w) OVER (PARTITION BY material_id {_QUEUE}) AS DOUBLE) + sum(k) OVER (PARTITION BY material_id {_QUEUE}) AS needed FROM m
),
short AS (SELECT request_id, count(*) AS n, max(lead_time_days) AS lead FROM c WHERE needed > current_stock GROUP BY 1),
d AS (
  SELECT q.request_id, q.due_date, DATE '{AS_OF}' + CAST(line_days AS INTEGER) AS line_date,
         CAST(coalesce(short.n, 0) AS INTEGER) AS short_materials, DATE '{AS_OF}' + CAST(short.lead + q.days AS INTEGER) AS material_date
  FROM q LEFT JOIN short USING (request_id)
)
SELECT r.request_id, line_date, short_materials, material_date, greatest(line_date, material_date) AS delivery_date,
       CASE WHEN line_date IS NOT NULL THEN greatest(CAST(greatest(line_date, material_date) - d.due_date AS INTEGER), 0) END AS late_days
FROM production_requests r LEFT JOIN d USING (request_id)
"""
