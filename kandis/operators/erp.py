"""ERP-style extracts: the plant's tables in the field names of an ERP system.

Orders become production orders (AUFNR, status codes CRTD/REL/TECO), products the
material master and raw materials the stock overview with stock values.  The
extracts feed downstream systems that expect these names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up
from kandis.functions.ordering import ordered_position
from kandis.functions.text import phrase_match
from kandis.operators.dashboard import POSITION_BUCKET, with_names

# ERP order status codes and the plant's order states they stand for.
STATUS_CODES = {"CRTD": "planned", "REL": "in_progress", "TECO": "completed"}
PLANT, STORAGE_LOCATION = "1000", "0001"


def erp_production_orders(
    orders: DataFrame, products: DataFrame, lines: DataFrame, status: str | None = None
) -> DataFrame:
    """Orders as ERP production orders, by start date then id.

    A known status code keeps orders in that state; no code or an unknown one
    keeps all.  Stored states without a code pass through unchanged.
    """
    j = with_names(orders, products, lines)
    if status in STATUS_CODES:
        j = j.where(F.col("status") == STATUS_CODES[status])
    code = F.col("status")
    expr = None
    for c, state in STATUS_CODES.items():
        expr = (F.when if expr is None else expr.when)(code == state, c)
    ranked = ordered_position(
        j,
        [F.col("start_date").asc(), F.col("id").asc()],
        [("_bd", F.col("start_date"), True), ("_bi", F.floor(F.col("id") / POSITION_BUCKET), True)],
    )
    return ranked.select(
        F.concat(F.lit("000"), (F.lit(1000000) + F.col("id")).cast("string")).alias("Aufnr"),
        "position",
        F.col("_sku").alias("Matnr"),
        F.col("product_name").alias("Maktx"),
        F.col("quantity").alias("Gamng"),
        F.col("start_date").alias("Gstrp"),
        F.col("end_date").alias("Gltrp"),
        expr.otherwise(code).alias("Status"),
        F.col("priority").alias("Priok"),
        F.col("line_name").alias("Arbpl"),
    )


def erp_material_master(products: DataFrame, material_name: str | None = None) -> DataFrame:
    """Products as material master records, optionally only names matching a phrase."""
    p = products if material_name is None else products.where(phrase_match("name", material_name))
    return p.select(
        F.col("id").alias("product_id"),
        F.col("sku").alias("Matnr"),
        F.col("name").alias("Maktx"),
        F.col("category").alias("Matkl"),
        F.col("unit_weight_g").alias("Brgew"),
        F.lit("G").alias("Gewei"),
        F.col("shelf_life_days").alias("Mhdhb"),
        F.col("unit_cost").alias("Stprs"),
        F.col("unit_price").alias("Verpr"),
        F.lit(PLANT).alias("Werks"),
        F.lit(STORAGE_LOCATION).alias("Lgort"),
    )


def stock_value(materials: DataFrame):
    """Exact stock value of each material rounded to cents (a decimal column)."""
    return F.round(exact("current_stock") * exact("unit_cost"), 2)


def erp_stock_overview(materials: DataFrame) -> DataFrame:
    """Raw materials numbered by name (code-point order, then id) with stock values.

    Raw materials are a fixed-size dimension, so one window numbers them.
    """
    i = F.row_number().over(Window.orderBy("name", "id")) - 1
    return materials.select(
        F.col("id").alias("material_id"),
        F.concat(F.lit("RM-"), (F.lit(1000) + i).cast("string")).alias("Matnr"),
        F.col("name").alias("Maktx"),
        F.col("unit").alias("Meins"),
        F.col("current_stock").alias("Labst"),
        F.col("reorder_point").alias("Minbe"),
        F.col("unit_cost").alias("Verpr"),
        stock_value(materials).cast("double").alias("Salk3"),
        F.lit(PLANT).alias("Werks"),
        F.lit(STORAGE_LOCATION).alias("Lgort"),
    )


def erp_stock_total(materials: DataFrame) -> DataFrame:
    """Number of materials and the sum of their already rounded stock values."""
    return materials.agg(
        F.count(F.lit(1)).alias("count"),
        half_up(F.coalesce(F.sum(stock_value(materials)), F.lit(0)), 2).alias("total_stock_value_eur"),
    )
