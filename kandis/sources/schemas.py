"""Declared schemas of the plant's tables.

Reading with a declared schema, never an inferred one, keeps types stable across
deliveries and lets the scan skip schema discovery.  Nullable columns are the ones
the plant's model allows to be empty; the readers do not enforce nullability (that
is a data check, see ``operators.checks``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("sku", StringType()),
    ("seasonal", BooleanType()),
    ("season", StringType()),
    ("unit_weight_g", DoubleType()),
    ("shelf_life_days", IntegerType()),
    ("unit_cost", DoubleType()),
    ("unit_price", DoubleType()),
)

PRODUCTION_LINES = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("type", StringType()),
    ("capacity_per_hour", LongType()),
    ("status", StringType()),
    ("efficiency_pct", DoubleType()),
)

SALES_HISTORY = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("date", DateType()),
    ("quantity", LongType()),
    ("revenue", DoubleType()),
    ("channel", StringType()),
    ("region", StringType()),
)

QUALITY_METRICS = _schema(
    ("id", LongType()),
    ("line_id", LongType()),
    ("timestamp", TimestampNTZType()),
    ("temperature_c", DoubleType()),
    ("humidity_pct", DoubleType()),
    ("weight_deviation_pct", DoubleType()),
    ("viscosity", DoubleType()),
    ("defect_rate_pct", DoubleType()),
    ("status", StringType()),
)

SUPPLIERS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("material_type", StringType()),
    ("reliability_score", DoubleType()),
    ("lead_time_days", IntegerType()),
    ("country", StringType()),
    ("contact_email", StringType()),
)

RAW_MATERIALS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("unit", StringType()),
    ("current_stock", DoubleType()),
    ("reorder_point", DoubleType()),
    ("lead_time_days", IntegerType()),
    ("supplier_id", LongType()),
    ("unit_cost", DoubleType()),
)

PRODUCTION_ORDERS = _schema(
    ("id", LongType()),
    ("product_id", LongType()),
    ("line_id", LongType()),
    ("quantity", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("status", StringType()),
    ("priority", StringType()),
)

QUALITY_DOCUMENTS = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("content", StringType()),
    ("category", StringType()),
    ("created_at", TimestampNTZType()),
    ("embedding", StringType()),
)

ACTIVITY_EVENTS = _schema(
    ("seq", LongType()),
    ("timestamp", DoubleType()),
    ("event_type", StringType()),
    ("agent", StringType()),
    ("detail", StringType()),
    ("elapsed", DoubleType()),
    ("data", MapType(StringType(), StringType(), True)),
)

WORKFLOW_EVENTS = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("run_id", StringType()),
    ("event", StringType()),
    ("steps", ArrayType(StringType(), True)),
    ("step", StringType()),
    ("elapsed", DoubleType()),
    ("result", StringType()),
    ("requires_approval", BooleanType()),
    ("error", StringType()),
)

DECISIONS = _schema(
    ("seq", LongType()),
    ("decided_at", TimestampType()),
    ("run_id", StringType()),
    ("step", StringType()),
    ("approved", BooleanType()),
    ("reason", StringType()),
)

PRODUCTION_REQUESTS = _schema(
    ("request_id", LongType()),
    ("product_name", StringType()),
    ("product_id", LongType()),
    ("quantity", LongType()),
    ("line_type", StringType()),
    ("due_date", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "products": PRODUCTS,
    "production_lines": PRODUCTION_LINES,
    "suppliers": SUPPLIERS,
    "raw_materials": RAW_MATERIALS,
    "sales_history": SALES_HISTORY,
    "quality_metrics": QUALITY_METRICS,
    "production_orders": PRODUCTION_ORDERS,
    "quality_documents": QUALITY_DOCUMENTS,
    "activity_events": ACTIVITY_EVENTS,
    "workflow_events": WORKFLOW_EVENTS,
    "decisions": DECISIONS,
    "production_requests": PRODUCTION_REQUESTS,
}

# The eight tables of the plant's relational model, in load order.
DOMAIN_TABLES = [
    "products",
    "production_lines",
    "sales_history",
    "quality_metrics",
    "suppliers",
    "raw_materials",
    "production_orders",
    "quality_documents",
]

# Columns that may be empty; every other column of a domain table is required.
NULLABLE = {
    ("products", "season"),
    ("quality_metrics", "viscosity"),
    ("suppliers", "contact_email"),
    ("quality_documents", "embedding"),
}
