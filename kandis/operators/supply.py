"""Inventory, suppliers, production orders and material planning.

Raw materials, suppliers and lines are fixed-size dimensions; numbering them with a
single window is bounded by their size.  Production requests and orders grow with
the business: requests are resolved to products through a join of their distinct
phrases with the catalogue, and expanded through the bill of materials with a
broadcast of the (tiny) BOM table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.functions.numbers import EXACT, exact, half_up, plain_number_text, ratio_half_up
from kandis.functions.ordering import ordered_position
from kandis.functions.text import phrase_match
from kandis.operators.dashboard import POSITION_BUCKET, low_stock, with_names

# Bill of materials per product group.  Weight lines give kilograms of material per
# kilogram of product; pack lines give product units per unit of packaging.
DEFAULT_BOM = [
    ("chocolate", "Kakaobohnen (Rohkakao)", 0.35, None),
    ("chocolate", "Kristallzucker", 0.30, None),
    ("chocolate", "Kakaobutter", 0.15, None),
    ("chocolate", "Vollmilchpulver", 0.12, None),
    ("chocolate", "Verpackungsfolie (Rolle)", None, 500.0),
    ("gummy", "Kristallzucker", 0.45, None),
    ("gummy", "Gelatine (Blatt)", 0.08, None),
    ("gummy", "Fruchtkonzentrate Mix", 0.15, None),
    ("gummy", "Zitronensäure", 0.02, None),
    ("gummy", "Verpackungsfolie (Rolle)", None, 500.0),
    ("marzipan", "Marzipan-Rohmasse", 0.65, None),
    ("marzipan", "Kristallzucker", 0.25, None),
    ("marzipan", "Mandeln (geschält)", 0.40, None),
    ("marzipan", "Verpackungsfolie (Rolle)", None, 400.0),
    ("other", "Kristallzucker", 0.20, None),
    ("other", "Verpackungsfolie (Rolle)", None, 300.0),
    ("other", "Kartonagen (Palette)", None, 200.0),
]

# Product categories and the BOM group they use; any other category uses 'other'.
CATEGORY_GROUP = {
    "Schokolade": "chocolate",
    "Saisonware": "chocolate",
    "Fruchtgummi": "gummy",
    "Marzipan": "marzipan",
}

# Stock bands on the unrounded stock ratio: (upper bound, label); the rest is GOOD.
STOCK_BANDS = [
    (1.0, "CRITICAL — below reorder point!"),
    (1.5, "LOW — approaching reorder point"),
    (2.5, "OK"),
]
WELL_STOCKED = "GOOD — well stocked"

ALL_SUFFICIENT = "All materials available — production can proceed."
REORDER_FIRST = "Some materials insufficient — reorder required before production."


def bom_frame(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """The bill of materials as a table (bom_group, material, factor_per_kg, units_per_pack)."""
    return spark.createDataFrame(
        rows or DEFAULT_BOM,
        "bom_group string, material string, factor_per_kg double, units_per_pack double",
    )


def bom_group(category: Column) -> Column:
    expr = None
    for cat, group in CATEGORY_GROUP.items():
        expr = (F.when if expr is None else expr.when)(category == cat, group)
    return expr.otherwise("other")


def _ratio_below(stock: Column, reorder: Column, bound: float) -> Column:
    """Exact ``stock / reorder < bound`` for a positive reorder point."""
    return exact(stock) < exact(reorder) * F.lit(Decimal(str(bound)))


def _suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        F.col("id").alias("_sid"),
        F.col("name").alias("supplier_name"),
        F.col("reliability_score").alias("supplier_reliability"),
        F.col("country").alias("supplier_country"),
    )


def inventory_status(materials: DataFrame, suppliers: DataFrame, material_name: str = "") -> DataFrame:
    """Matching materials with supplier, rounded stock ratio and stock band.

    Materials without a supplier drop out; a reorder point of 0 gives a null ratio
    and band.
    """
    m = materials.where(phrase_match("name", material_name))
    s = _suppliers(suppliers)
    j = m.join(s, m["supplier_id"] == s["_sid"], "inner")
    stock, reorder = F.col("current_stock"), F.col("reorder_point")
    band = F.when(reorder == 0, F.lit(None).cast("string"))
    for bound, label in STOCK_BANDS:
        band = band.when(_ratio_below(stock, reorder, bound), label)
    band = band.otherwise(WELL_STOCKED)
    return j.select(
        F.col("id").alias("material_id"),
        "name",
        "current_stock",
        "unit",
        "reorder_point",
        "lead_time_days",
        "unit_cost",
        "supplier_name",
        "supplier_reliability",
        "supplier_country",
        ratio_half_up("current_stock", "reorder_point", 2).alias("stock_ratio"),
        band.alias("stock_status"),
    )


def reorder_alerts(materials: DataFrame, suppliers: DataFrame, factor: float = 1.5) -> DataFrame:
    """Materials at or below ``factor`` x reorder point that have a supplier, lowest ratio first."""
    m = materials.where(low_stock(materials, factor))
    s = _suppliers(suppliers)
    j = m.join(s, m["supplier_id"] == s["_sid"], "inner").withColumn(
        "_ratio", F.try_divide(exact("current_stock"), exact("reorder_point"))
    )
    ranked = ordered_position(j, [F.col("_ratio").asc_nulls_first(), F.col("id").asc()])
    urgency = F.when(F.col("_ratio") < 1, "CRITICAL").otherwise("WARNING")
    return ranked.select(
        F.col("id").alias("material_id"),
        "position",
        "name",
        F.concat(plain_number_text("current_stock"), F.lit(" "), F.col("unit")).alias("current_stock_text"),
        F.concat(plain_number_text("reorder_point"), F.lit(" "), F.col("unit")).alias("reorder_point_text"),
        half_up("_ratio", 2).alias("stock_ratio"),
        urgency.alias("urgency"),
        "lead_time_days",
        "supplier_name",
        "supplier_country",
        half_up(exact("reorder_point") * exact("unit_cost"), 2).alias("estimated_cost"),
    )


def production_orders_status(
    orders: DataFrame, products: DataFrame, lines: DataFrame, status_filter: str | None = None
) -> DataFrame:
    """Orders with names, by priority text descending, then start date and id."""
    j = with_names(orders, products, lines)
    if status_filter is not None:
        j = j.where(F.col("status") == F.lit(status_filter))
    order = [F.col("priority").desc_nulls_last(), F.col("start_date").asc(), F.col("id").asc()]
    buckets = [
        ("_bp", F.col("priority"), False),
        ("_bd", F.col("start_date"), True),
        ("_bi", F.floor(F.col("id") / POSITION_BUCKET), True),
    ]
    ranked = ordered_position(j, order, buckets)
    return ranked.select(
        "id", "position", "product_id", "line_id", "quantity", "start_date", "end_date", "status",
        "priority", "product_name", "category", "line_name",
    )


def match_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Every request with its product: its product_id when that exists, else the lowest-id
    product whose name matches the request's phrase, else nulls.

    Phrases are matched once per distinct phrase, not once per request.
    """
    cat = products.select(
        F.struct(F.col("id").alias("product_id"), "name", "category", "unit_weight_g").alias("_by_id")
    )
    asked = requests.select("request_id", "product_id", "product_name", "quantity", "line_type", "due_date")
    by_id = asked.join(cat, asked["product_id"] == F.col("_by_id.product_id"), "left")
    phrases = by_id.where(F.col("_by_id").isNull()).select(F.col("product_name").alias("_phrase")).distinct()
    by_name = (
        phrases.join(cat, phrase_match(F.col("_by_id.name"), F.col("_phrase")), "inner")
        .groupBy("_phrase")
        .agg(F.min("_by_id").alias("_by_name"))
    )
    # Requests that have a product already get keys of their own, so that they don't meet in one task.
    phrase = F.when(F.col("_by_id").isNull(), F.col("product_name")).otherwise(F.col("request_id").cast("string"))
    found = by_id.join(by_name, phrase == F.col("_phrase"), "left").withColumn(
        "_found", F.coalesce("_by_id", "_by_name")
    )
    return found.select(
        "request_id",
        "_found.product_id",
        F.col("_found.name").alias("product_name"),
        "_found.category",
        "quantity",
        "line_type",
        "due_date",
        product_weight("_found.unit_weight_g").alias("_weight_exact"),
    )


def product_weight(unit_weight_g: str) -> Column:
    """Exact kilograms of ``quantity`` units."""
    return (exact(unit_weight_g) * exact("quantity") / 1000).cast(EXACT)


def resolve_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """The requests that have a product (see :func:`match_products`)."""
    return match_products(requests, products).where(F.col("product_id").isNotNull())


def _need(factor_per_kg: Column, units_per_pack: Column) -> Column:
    """Exact need of one BOM line for a row's weight and quantity."""
    by_weight = (F.col("_weight_exact") * exact(factor_per_kg)).cast(EXACT)
    return F.when(factor_per_kg.isNotNull(), by_weight).otherwise(
        F.try_divide(exact("quantity"), exact(units_per_pack))
    )


def expand_bom(resolved: DataFrame, bom: DataFrame) -> DataFrame:
    """One row per resolved request and BOM line, with the exact need ``_need``."""
    r = resolved.withColumn("_group", bom_group(F.col("category")))
    b = F.broadcast(bom)
    j = r.join(b, r["_group"] == b["bom_group"], "inner")
    return j.withColumn("_need", _need(F.col("factor_per_kg"), F.col("units_per_pack")))


def material_requirements(requests: DataFrame, products: DataFrame, bom: DataFrame) -> DataFrame:
    """Per request and BOM line: resolved product, its weight in kg and the need."""
    rows = expand_bom(resolve_products(requests, products), bom)
    # Pack lines report quantity / units as a double quotient; the exact decimal need
    # stays in use for stock comparisons.
    needed = F.when(F.col("factor_per_kg").isNotNull(), F.col("_need").cast("double")).otherwise(
        F.col("quantity").cast("double") / F.col("units_per_pack")
    )
    return rows.select(
        "request_id",
        "product_id",
        "product_name",
        "category",
        F.col("_weight_exact").cast("double").alias("weight_kg"),
        "material",
        needed.alias("needed"),
    )


def resolve_stock_rows(bom: DataFrame, materials: DataFrame) -> DataFrame:
    """For each BOM material, the lowest-id raw material whose name contains its stem.

    The stem is the BOM name before any '(' with blanks trimmed.  Materials without
    a stock row are absent.
    """
    names = bom.select("material").distinct().withColumn(
        "_stem", F.trim(F.substring_index("material", "(", 1))
    )
    m = materials.select(F.col("id").alias("_mid"), F.col("name").alias("_mname"))
    hit = names.join(m, phrase_match(F.col("_mname"), F.col("_stem")), "inner").groupBy("material").agg(
        F.min("_mid").alias("material_id")
    )
    return hit.join(
        materials.select(
            F.col("id").alias("material_id"),
            F.col("name").alias("stock_name"),
            "unit",
            "current_stock",
            "lead_time_days",
            "supplier_id",
        ),
        "material_id",
        "inner",
    )


def stocked_lines(
    requests: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame
) -> DataFrame:
    """Per resolved request and BOM line with a stock row: the exact need ``_need``, the
    material's stock columns, whether it suffices and the shortfall."""
    expanded = expand_bom(resolve_products(requests, products), bom)
    j = expanded.join(F.broadcast(resolve_stock_rows(bom, materials)), "material", "inner")
    sufficient = exact("current_stock") >= F.col("_need")
    return j.withColumn("sufficient", sufficient).withColumn(
        "shortfall",
        F.when(F.col("sufficient"), F.lit(0.0)).otherwise(half_up(F.col("_need") - exact("current_stock"), 1)),
    )


def material_availability(
    requests: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame
) -> DataFrame:
    """Per request and BOM line with a stock row: stock, need, sufficiency and shortfall."""
    return stocked_lines(requests, products, materials, bom).select(
        "request_id",
        "material",
        "material_id",
        "unit",
        "current_stock",
        half_up("_need", 1).alias("needed"),
        "sufficient",
        "shortfall",
        "lead_time_days",
    )


def _count(lines: Column | str) -> Column:
    return F.coalesce(F.array_size(lines), F.lit(0))


def with_material_figures(matched: DataFrame, materials: DataFrame, bom: DataFrame) -> DataFrame:
    """Adds ``short_materials``, ``materials_missing`` and ``short_lead_days`` to each request.

    They count the BOM lines whose stock is too small and those without a stock row, and give
    the longest lead time among the short ones.  A BOM group travels as one array with its
    stock, so each request is judged within its own row.
    """
    kits = (
        bom.join(resolve_stock_rows(bom, materials), "material", "left")
        .groupBy("bom_group")
        .agg(F.collect_list(F.struct(
            "factor_per_kg", "units_per_pack", "material_id", "current_stock", "lead_time_days"
        )).alias("_kit"))
    )
    kit = F.col("_kit")
    short = F.filter(kit, lambda x: exact(x["current_stock"]) < _need(x["factor_per_kg"], x["units_per_pack"]))
    return (
        matched.withColumn("_group", bom_group(F.col("category")))
        .join(F.broadcast(kits), F.col("_group") == F.col("bom_group"), "left")
        .withColumn("_short", short)
        .withColumn("short_materials", _count("_short"))
        .withColumn("materials_missing", _count(F.filter(kit, lambda x: x["material_id"].isNull())))
        .withColumn("short_lead_days", F.array_max(F.transform("_short", lambda x: x["lead_time_days"])))
        .drop("_group", "bom_group", "_kit", "_short")
    )


def material_verdict(
    requests: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame
) -> DataFrame:
    """Per resolved request: weight, whether every found material suffices, and advice."""
    judged = with_material_figures(resolve_products(requests, products), materials, bom)
    all_ok = F.col("short_materials") == 0
    return judged.select(
        "request_id",
        "product_name",
        "quantity",
        half_up("_weight_exact", 1).alias("total_weight_kg"),
        all_ok.alias("all_materials_sufficient"),
        "materials_missing",
        F.when(all_ok, ALL_SUFFICIENT).otherwise(REORDER_FIRST).alias("recommendation"),
    )


def supplier_info(suppliers: DataFrame, supplier_name: str | None = None) -> DataFrame:
    """All suppliers by reliability (best first), or those matching a name in id order."""
    if supplier_name is None:
        ranked = ordered_position(suppliers, [F.desc("reliability_score"), F.asc("id")])
    else:
        ranked = ordered_position(suppliers.where(phrase_match("name", supplier_name)), [F.asc("id")])
    return ranked.select(
        "id", "position", "name", "material_type", "reliability_score", "lead_time_days", "country", "contact_email"
    )
