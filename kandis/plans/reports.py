"""Report and extract jobs: ERP extract files, the nightly dashboard refresh and the
JSON reports of the sales and quality tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.operators import dashboard as dash_ops
from kandis.operators import erp
from kandis.operators import reports
from kandis.plans import dashboard as dash
from kandis.plans import sales as sales_plan
from kandis.plans import supply as supply_plan
from kandis.storage import job_folder
from kandis.sources.tables import Tables

REPORT_PHRASES = ["osterhase", "vollmilch", "marzipan", "zzzz"]


def _written(spark: SparkSession, name_col: str, count_col: str, outputs: list[tuple[str, str, str]]) -> DataFrame:
    parts = [
        spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias(count_col)).select(
            F.lit(name).alias(name_col), count_col
        )
        for name, path, fmt in outputs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def erp_extract_files(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Write the four ERP extracts as JSON lines, one folder each, replacing earlier
    output; returns rows written per extract."""
    t = Tables(spark, tables_dir)
    extracts = {
        "production_orders": erp.erp_production_orders(t.production_orders, t.products, t.production_lines, None),
        "material_master": erp.erp_material_master(t.products, None),
        "stock_overview": erp.erp_stock_overview(t.raw_materials),
        "stock_total": erp.erp_stock_total(t.raw_materials),
    }
    outputs = []
    for name, df in extracts.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").json(path)
        outputs.append((name, path, "json"))
    return _written(spark, "extract", "rows", outputs)


def run_erp_extract_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erp_extract_files(spark, tables_dir, job_folder(spark, "erp_extract_files", tables_dir) + "/extracts")


def dashboard_refresh(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Rewrite the five dashboard tables from one reading of the inputs.

    All five datasets are built from the same scanned tables, so they see the same
    file listing even when new files land during the refresh.
    """
    t = Tables(spark, tables_dir)
    datasets = {
        "dashboard_kpis": dash.dashboard_kpis_from(t),
        "sales_trend": dash_ops.sales_trend(t.sales_history),
        "quality_overview": dash.quality_overview_from(t),
        "inventory_levels": dash_ops.inventory_levels(t.raw_materials),
        "order_board": dash.order_board_from(t),
    }
    outputs = []
    for name, df in datasets.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        outputs.append((name, path, "parquet"))
    return _written(spark, "dataset", "rows", outputs)


def run_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_refresh(spark, tables_dir, job_folder(spark, "dashboard_refresh", tables_dir) + "/tables")


def run_sales_lookup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON document per phrase to the job's report folder and returns them."""
    t = Tables(spark, tables_dir)
    out = reports.sales_lookup_report(
        t.sales_history, t.products, reports.search_phrases(spark, REPORT_PHRASES),
        sales_plan.YEAR_START, sales_plan.YEAR_END, sales_plan.LOOKUP_LIMIT,
    )
    path = job_folder(spark, "sales_lookup_report", tables_dir) + "/reports"
    out.write.mode("overwrite").json(path)
    return spark.read.schema("search string, report string").json(path)


def run_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one JSON document per line to the job's report folder and returns them."""
    t = Tables(spark, tables_dir)
    out = reports.line_quality_report(t.quality_metrics, t.production_lines)
    path = job_folder(spark, "line_quality_report", tables_dir) + "/reports"
    out.write.mode("overwrite").json(path)
    return spark.read.schema("line_id bigint, report string").json(path)


def _count_sql(pairs: list[tuple[str, str]], name_col: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {name_col}, count(*) AS rows FROM ({sql}) x" for name, sql in pairs
    )


ERP_EXTRACT_FILES_SQL = _count_sql(
    [
        ("production_orders", supply_plan.ERP_PRODUCTION_ORDERS_SQL),
        ("material_master", supply_plan.ERP_MATERIAL_MASTER_SQL),
        ("stock_overview", supply_plan.ERP_STOCK_OVERVIEW_SQL),
        ("stock_total", supply_plan.ERP_STOCK_TOTAL_SQL),
    ],
    "extract",
)

DASHBOARD_REFRESH_SQL = _count_sql(
    [
        ("dashboard_kpis", dash.DASHBOARD_KPIS_SQL),
        ("sales_trend", dash.SALES_TREND_SQL),
        ("quality_overview", dash.QUALITY_OVERVIEW_SQL),
        ("inventory_levels", dash.INVENTORY_LEVELS_SQL),
        ("order_board", dash.ORDER_BOARD_SQL),
    ],
    "dataset",
)
