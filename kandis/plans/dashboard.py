"""Dashboard jobs for the plant's March 2026 reporting day.

The board shows the month 2026-03 against February, and quality since the start of
2026-03-23.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kandis.functions.duckdb_sql import UNIQUE_SALES, dec, mean_hu, ratio_hu, sum_hu
from kandis.operators import dashboard as ops
from kandis.sources.tables import Tables

MONTH = "2026-03"
SINCE = "2026-03-23 00:00:00"
ALERT_FACTOR = 1.5
LOWEST_STOCK_LIMIT = 12


def run_kpi_active_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kpi_active_production(Tables(spark, tables_dir).production_orders)


def run_kpi_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kpi_quality_score(Tables(spark, tables_dir).quality_metrics, SINCE)


def run_kpi_inventory_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kpi_inventory_alerts(Tables(spark, tables_dir).raw_materials, ALERT_FACTOR)


def run_kpi_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.kpi_revenue(Tables(spark, tables_dir).sales_history, MONTH)


def dashboard_kpis_from(t: Tables) -> DataFrame:
    return ops.dashboard_kpis(
        t.production_orders, t.quality_metrics, t.raw_materials, t.sales_history, MONTH, SINCE, ALERT_FACTOR
    )


def run_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_kpis_from(Tables(spark, tables_dir))


def run_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_trend(Tables(spark, tables_dir).sales_history)


def run_sales_trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_trend_series(run_sales_trend(spark, tables_dir))


def quality_overview_from(t: Tables) -> DataFrame:
    return ops.quality_overview(t.quality_metrics, t.production_lines, SINCE)


def run_quality_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_overview_from(Tables(spark, tables_dir))


def run_line_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.line_health(run_quality_overview(spark, tables_dir))


def run_inventory_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.inventory_levels(Tables(spark, tables_dir).raw_materials)


def run_lowest_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lowest_stock(run_inventory_levels(spark, tables_dir), LOWEST_STOCK_LIMIT)


def order_board_from(t: Tables) -> DataFrame:
    return ops.order_board(t.production_orders, t.products, t.production_lines)


def run_order_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_board_from(Tables(spark, tables_dir))


KPI_ACTIVE_PRODUCTION_SQL = """
SELECT count(*) AS active_orders, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_in_production
FROM production_orders WHERE status = 'in_progress'
"""

KPI_QUALITY_SCORE_SQL = f"""
WITH a AS (
  SELECT count(*) FILTER (WHERE status = 'ok') AS ok, count(*) AS n
  FROM quality_metrics WHERE timestamp >= TIMESTAMP '{SINCE}'
), s AS (
  SELECT {ratio_hu('CAST(ok AS DECIMAL(24,6)) * 100', 'CAST(n AS DECIMAL(24,6))', 1)} AS quality_score FROM a
)
SELECT quality_score,
       CASE WHEN quality_score >= 95 THEN 'Excellent' WHEN quality_score >= 90 THEN 'Good'
            WHEN quality_score IS NOT NULL THEN 'Needs attention' END AS quality_label
FROM s
"""

KPI_INVENTORY_ALERTS_SQL = f"""
SELECT inventory_alerts, CASE WHEN inventory_alerts = 0 THEN 'All stocked' ELSE 'Materials low' END AS inventory_label
FROM (SELECT count(*) FILTER (WHERE {dec('current_stock')} <= {dec('reorder_point')} * {ALERT_FACTOR}) AS inventory_alerts
      FROM raw_materials)
"""

KPI_REVENUE_SQL = f"""
WITH a AS (
  SELECT round(coalesce(sum(CASE WHEN date >= DATE '2026-03-01' THEN {dec('revenue')} END), 0), 2) AS t,
         round(coalesce(sum(CASE WHEN date < DATE '2026-03-01' THEN {dec('revenue')} END), 0), 2) AS l
  FROM {UNIQUE_SALES} s WHERE date >= DATE '2026-02-01' AND date < DATE '2026-04-01'
)
SELECT CAST(t AS DOUBLE) AS revenue_this_month, CAST(l AS DOUBLE) AS revenue_last_month,
       CASE WHEN l = 0 THEN 0.0 ELSE {ratio_hu('(t - l) * 100', 'l', 1)} END AS revenue_change_pct
FROM a
"""

DASHBOARD_KPIS_SQL = f"""
SELECT a.*, b.*, c.*, d.*
FROM ({KPI_ACTIVE_PRODUCTION_SQL}) a, ({KPI_QUALITY_SCORE_SQL}) b,
     ({KPI_INVENTORY_ALERTS_SQL}) c, ({KPI_REVENUE_SQL}) d
"""

SALES_TREND_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, {sum_hu('revenue', 2)} AS revenue, CAST(sum(quantity) AS BIGINT) AS quantity
FROM {UNIQUE_SALES} s GROUP BY 1 ORDER BY 1
"""

SALES_TREND_SERIES_SQL = f"""
SELECT month, substring(month, 3, 5) AS label,
       CAST(floor(revenue / 1000 + 0.5) AS BIGINT) AS revenue_k,
       CAST(floor(quantity / 1000 + 0.5) AS BIGINT) AS quantity_k,
       CAST(substring(month, 6, 2) AS INTEGER) BETWEEN 10 AND 12 AS is_christmas,
       CAST(substring(month, 6, 2) AS INTEGER) BETWEEN 2 AND 4 AS is_easter
FROM ({SALES_TREND_SQL}) t
"""

QUALITY_OVERVIEW_SQL = f"""
SELECT q.line_id, l.name AS line_name, l.type,
       {mean_hu('q.temperature_c', 1)} AS avg_temp,
       {mean_hu('q.humidity_pct', 1)} AS avg_humidity,
       {mean_hu('q.weight_deviation_pct', 2)} AS avg_weight_dev,
       {mean_hu('q.defect_rate_pct', 2)} AS avg_defect_rate,
       count(*) FILTER (WHERE q.status = 'warning') AS warnings,
       count(*) FILTER (WHERE q.status = 'critical') AS criticals,
       count(*) AS total_readings
FROM quality_metrics q JOIN production_lines l ON q.line_id = l.id
WHERE q.timestamp >= TIMESTAMP '{SINCE}'
GROUP BY q.line_id, l.name, l.type
"""

LINE_HEALTH_SQL = f"""
SELECT line_id, line_name,
       CASE WHEN criticals > 0 THEN 'critical' WHEN warnings > 0 THEN 'warning' ELSE 'ok' END AS health,
       (warnings > 0 OR criticals > 0) AS has_issues
FROM ({QUALITY_OVERVIEW_SQL}) o
"""

INVENTORY_LEVELS_SQL = f"""
SELECT id AS material_id, CAST(row_number() OVER (ORDER BY r ASC NULLS FIRST, id) AS INTEGER) AS position,
       name, current_stock, reorder_point, unit, r AS stock_ratio
FROM (SELECT *, {ratio_hu(dec('current_stock'), dec('reorder_point'), 2)} AS r FROM raw_materials) m
"""

LOWEST_STOCK_SQL = f"""
SELECT material_id, position,
       CASE WHEN length(name) > 20 THEN substring(name, 1, 18) || '…' ELSE name END AS short_name,
       stock_ratio,
       CASE WHEN stock_ratio IS NULL OR stock_ratio < 1 THEN 'critical' WHEN stock_ratio < 1.5 THEN 'low'
            WHEN stock_ratio < 2.0 THEN 'ok' ELSE 'good' END AS band
FROM ({INVENTORY_LEVELS_SQL}) v WHERE position <= {LOWEST_STOCK_LIMIT}
"""

ORDER_BOARD_SQL = """
SELECT o.id,
       row_number() OVER (ORDER BY
         CASE o.status WHEN 'in_progress' THEN 1 WHEN 'planned' THEN 2 WHEN 'completed' THEN 3 END ASC NULLS FIRST,
         CASE o.priority WHEN 'high' THEN 1 WHEN 'normal' THEN 2 WHEN 'low' THEN 3 END ASC NULLS FIRST,
         o.id) AS position,
       p.name AS product, l.name AS line, o.quantity, o.start_date, o.end_date, o.status, o.priority,
       regexp_replace(o.status, '^([^_]*)_', '\\1 ') AS status_label
FROM production_orders o JOIN products p ON o.product_id = p.id JOIN production_lines l ON o.line_id = l.id
"""
