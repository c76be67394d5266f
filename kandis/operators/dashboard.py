"""Dashboard datasets: headline figures, sales trend, line quality, stock and orders.

Each headline figure is a one-row aggregate; :func:`dashboard_kpis` stacks the four
rows and folds them into one, so the four scans run side by side and no join is
needed.  The board datasets are built for direct display: rounded figures, labels
and an explicit ``position`` where the order matters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up, mean_half_up, ratio_half_up, sum_half_up
from kandis.functions.ordering import ordered_position
from kandis.functions.text import shorten
from kandis.functions.times import ntz
from kandis.operators.sales import month_key, unique_sales

# Board order of order states and priorities; anything else has no rank.
STATUS_RANK = {"in_progress": 1, "planned": 2, "completed": 3}
PRIORITY_RANK = {"high": 1, "normal": 2, "low": 3}

# Rows per numbering bucket for tables that grow with the business.
POSITION_BUCKET = 100_000


def kpi_active_production(orders: DataFrame) -> DataFrame:
    """Orders exactly 'in_progress' and the units they carry (0 when none)."""
    active = orders.where(F.col("status") == "in_progress")
    return active.agg(
        F.count(F.lit(1)).alias("active_orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units_in_production"),
    )


def kpi_quality_score(readings: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Percentage of 'ok' readings at or after ``since`` with a label; null when none."""
    recent = readings.where(F.col("timestamp") >= ntz(since))
    agg = recent.agg(
        F.count_if(F.col("status") == "ok").alias("_ok"), F.count(F.lit(1)).alias("_n")
    )
    score = half_up(F.try_divide(exact("_ok") * 100, exact("_n")), 1)
    return agg.select(score.alias("quality_score")).select(
        "quality_score",
        F.when(F.col("quality_score") >= 95, "Excellent")
        .when(F.col("quality_score") >= 90, "Good")
        .when(F.col("quality_score").isNotNull(), "Needs attention")
        .alias("quality_label"),
    )


def low_stock(materials: DataFrame, factor: float = 1.5):
    """Column predicate: stock at or below ``factor`` times the reorder point, exactly."""
    return exact("current_stock") <= exact("reorder_point") * F.lit(Decimal(str(factor)))


def kpi_inventory_alerts(materials: DataFrame, factor: float = 1.5) -> DataFrame:
    """Materials at or below ``factor`` x reorder point, with no supplier check."""
    agg = materials.agg(F.count_if(low_stock(materials, factor)).alias("inventory_alerts"))
    return agg.select(
        "inventory_alerts",
        F.when(F.col("inventory_alerts") == 0, "All stocked").otherwise("Materials low").alias(
            "inventory_label"
        ),
    )


def _month_start(month: str) -> dt.date:
    year, mon = (int(x) for x in month.split("-"))
    return dt.date(year, mon, 1)


def _shift_month(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) + months
    return dt.date(total // 12, total % 12 + 1, 1)


def kpi_revenue(sales: DataFrame, month: str) -> DataFrame:
    """Revenue of ``month`` ('YYYY-MM') and the month before, and the change in percent."""
    this_start = _month_start(month)
    last_start = _shift_month(this_start, -1)
    next_start = _shift_month(this_start, 1)
    s = sales.where((F.col("date") >= F.lit(last_start)) & (F.col("date") < F.lit(next_start)))
    s = unique_sales(s.select("id", "date", "revenue"))
    is_this = F.col("date") >= F.lit(this_start)
    agg = s.agg(
        F.round(F.coalesce(F.sum(F.when(is_this, exact("revenue"))), F.lit(0)), 2).alias("_this"),
        F.round(F.coalesce(F.sum(F.when(~is_this, exact("revenue"))), F.lit(0)), 2).alias("_last"),
    )
    change = F.when(F.col("_last") == 0, F.lit(0.0)).otherwise(
        half_up((F.col("_this") - F.col("_last")) * 100 / F.col("_last"), 1)
    )
    return agg.select(
        F.col("_this").cast("double").alias("revenue_this_month"),
        F.col("_last").cast("double").alias("revenue_last_month"),
        change.alias("revenue_change_pct"),
    )


def dashboard_kpis(
    orders: DataFrame,
    readings: DataFrame,
    materials: DataFrame,
    sales: DataFrame,
    month: str,
    since: str | dt.datetime,
    factor: float = 1.5,
) -> DataFrame:
    """The four headline figures as one row."""
    parts = [
        kpi_active_production(orders),
        kpi_quality_score(readings, since),
        kpi_inventory_alerts(materials, factor),
        kpi_revenue(sales, month),
    ]
    fields = [f for p in parts for f in p.schema.fields]
    padded = [
        p.select(
            *[
                F.col(f.name) if f.name in p.columns else F.lit(None).cast(f.dataType).alias(f.name)
                for f in fields
            ]
        )
        for p in parts
    ]
    stacked = reduce(DataFrame.unionByName, padded)
    # Each column is set in exactly one of the stacked rows.
    return stacked.agg(*[F.max(f.name).alias(f.name) for f in fields])


def sales_trend(sales: DataFrame) -> DataFrame:
    """Revenue and quantity per 'YYYY-MM' over the whole history, ascending."""
    s = unique_sales(sales.select("id", "date", "quantity", "revenue"))
    return (
        s.groupBy(month_key().alias("month"))
        .agg(sum_half_up("revenue", 2).alias("revenue"), F.sum("quantity").alias("quantity"))
        .orderBy("month")
    )


def sales_trend_series(trend: DataFrame) -> DataFrame:
    """Chart points in thousands with 'YY-MM' labels and season flags."""
    mon = F.substring("month", 6, 2).cast("int")
    return trend.select(
        "month",
        F.substring("month", 3, 5).alias("label"),
        F.floor(exact("revenue") / 1000 + F.lit(Decimal("0.5"))).cast("long").alias("revenue_k"),
        F.floor(exact("quantity") / 1000 + F.lit(Decimal("0.5"))).cast("long").alias("quantity_k"),
        mon.between(10, 12).alias("is_christmas"),
        mon.between(2, 4).alias("is_easter"),
    )


def quality_overview(readings: DataFrame, lines: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Per line with readings at or after ``since``: rounded means and status counts."""
    recent = readings.where(F.col("timestamp") >= ntz(since))
    per_line = recent.groupBy("line_id").agg(
        mean_half_up("temperature_c", 1).alias("avg_temp"),
        mean_half_up("humidity_pct", 1).alias("avg_humidity"),
        mean_half_up("weight_deviation_pct", 2).alias("avg_weight_dev"),
        mean_half_up("defect_rate_pct", 2).alias("avg_defect_rate"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "critical").alias("criticals"),
        F.count(F.lit(1)).alias("total_readings"),
    )
    names = lines.select(F.col("id").alias("_lid"), F.col("name").alias("line_name"), "type")
    j = per_line.join(names, per_line["line_id"] == names["_lid"], "inner")
    return j.select(
        "line_id", "line_name", "type", "avg_temp", "avg_humidity", "avg_weight_dev",
        "avg_defect_rate", "warnings", "criticals", "total_readings",
    )


def line_health(overview: DataFrame) -> DataFrame:
    """Health state per line from its critical and warning counts."""
    health = (
        F.when(F.col("criticals") > 0, "critical").when(F.col("warnings") > 0, "warning").otherwise("ok")
    )
    return overview.select(
        "line_id",
        "line_name",
        health.alias("health"),
        ((F.col("warnings") > 0) | (F.col("criticals") > 0)).alias("has_issues"),
    )


def inventory_levels(materials: DataFrame) -> DataFrame:
    """Every material with its rounded stock ratio, lowest first (null ratios first).

    Raw materials are a fixed-size dimension, so one window numbers them.
    """
    m = materials.select(
        F.col("id").alias("material_id"),
        "name",
        "current_stock",
        "reorder_point",
        "unit",
        ratio_half_up("current_stock", "reorder_point", 2).alias("stock_ratio"),
    )
    ranked = ordered_position(m, [F.col("stock_ratio").asc_nulls_first(), F.col("material_id").asc()])
    return ranked.select(
        "material_id", "position", "name", "current_stock", "reorder_point", "unit", "stock_ratio"
    )


def lowest_stock(levels: DataFrame, limit: int = 12) -> DataFrame:
    """The first ``limit`` rows of :func:`inventory_levels`, banded and with short names."""
    band = (
        F.when(F.col("stock_ratio").isNull() | (F.col("stock_ratio") < 1), "critical")
        .when(F.col("stock_ratio") < 1.5, "low")
        .when(F.col("stock_ratio") < 2.0, "ok")
        .otherwise("good")
    )
    return levels.where(F.col("position") <= limit).select(
        "material_id", "position", shorten("name").alias("short_name"), "stock_ratio", band.alias("band")
    )


def _rank(col: str, ranks: dict[str, int]):
    expr = None
    for value, rank in ranks.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == value, rank)
    return expr


def with_names(orders: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with product and line attributes; orders missing either drop out."""
    p = products.select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name"), "category", F.col("sku").alias("_sku")
    )
    ln = lines.select(F.col("id").alias("_lid"), F.col("name").alias("line_name"))
    j = orders.join(p, orders["product_id"] == p["_pid"], "inner")
    return j.join(ln, j["line_id"] == ln["_lid"], "inner").drop("_pid", "_lid")


def order_board(orders: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders in board order: in progress, planned, completed; then high, normal, low."""
    j = with_names(orders, products, lines)
    j = j.withColumn("_s", _rank("status", STATUS_RANK)).withColumn("_p", _rank("priority", PRIORITY_RANK))
    order = [F.col("_s").asc_nulls_first(), F.col("_p").asc_nulls_first(), F.col("id").asc()]
    buckets = [
        ("_bs", F.col("_s"), True),
        ("_bp", F.col("_p"), True),
        ("_bi", F.floor(F.col("id") / POSITION_BUCKET), True),
    ]
    ranked = ordered_position(j, order, buckets)
    return ranked.select(
        "id",
        "position",
        F.col("product_name").alias("product"),
        F.col("line_name").alias("line"),
        "quantity",
        "start_date",
        "end_date",
        "status",
        "priority",
        F.regexp_replace("status", "^([^_]*)_", "$1 ").alias("status_label"),
    )
