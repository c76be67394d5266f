"""Table checks: row counts, key and constraint violations, default filling.

The plant's model declares keys, required columns, a unique SKU and five foreign
keys, but deliveries do not enforce them.  :func:`validate_tables` measures every
rule with two aggregate passes per table (plus one anti-join per foreign key against
the small parent table) and reports zero counts too, so a report row disappearing
is never mistaken for a clean table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.sources.schemas import DOMAIN_TABLES, NULLABLE

# (child table, column, parent table); the parent key is always ``id``.
FOREIGN_KEYS = [
    ("sales_history", "product_id", "products"),
    ("quality_metrics", "line_id", "production_lines"),
    ("raw_materials", "supplier_id", "suppliers"),
    ("production_orders", "product_id", "products"),
    ("production_orders", "line_id", "production_lines"),
]

# Column defaults of the plant's schema, filled in when a value is missing.
DEFAULTS = {
    "products": {"seasonal": False},
    "production_lines": {"status": "running", "efficiency_pct": 95.0},
    "quality_metrics": {"defect_rate_pct": 0.0, "status": "ok"},
    "production_orders": {"status": "planned", "priority": "normal"},
}

REPORT_SCHEMA = "table_name string, rule string, column_name string, violations bigint"


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _rows_beyond_ids(df: DataFrame) -> DataFrame:
    """Rows minus distinct ids.

    Ids are bits in words of 64 neighbours, so ids in sequence take a 64th of the groups.
    """
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = df.groupBy(F.shiftright("id", 6)).agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_ids"))
    beyond = F.col("_rows") - F.coalesce(F.bit_count("_ids"), F.lit(0))
    return words.agg(F.coalesce(F.sum(beyond), F.lit(0)).alias("violations"))


def _rule_rows(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    required = [c for c in df.columns if (name, c) not in NULLABLE]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required]
    if name == "products":
        aggs.append(F.count_distinct("sku").alias("_skus"))
    agg = df.agg(*aggs)
    rows = [
        F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
                 F.col(f"_null_{c}").alias("violations"))
        for c in required
    ]
    if name == "products":
        rows.append(F.struct(F.lit("unique").alias("rule"), F.lit("sku").alias("column_name"),
                             (F.col("_rows") - F.col("_skus")).alias("violations")))
    keys = _rows_beyond_ids(df).select(
        F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit("id").alias("column_name"), "violations"
    )
    return keys.unionByName(agg.select(F.lit(name).alias("table_name"), F.inline(F.array(*rows))))


def _foreign_key_rows(tables: dict[str, DataFrame]) -> list[DataFrame]:
    out = []
    for child, col, parent in FOREIGN_KEYS:
        # Counted per key before the join, so a busy parent's rows never meet in one task.
        c = tables[child].select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_rows"))
        p = tables[parent].select(F.col("id").alias("_k"))
        missing = c.join(p, "_k", "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))
        out.append(
            missing.select(
                F.lit(child).alias("table_name"), F.lit("foreign_key").alias("rule"),
                F.lit(col).alias("column_name"), "violations",
            )
        )
    return out


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, rule and column over the eight domain tables."""
    parts = [_rule_rows(name, tables[name]) for name in DOMAIN_TABLES]
    parts += _foreign_key_rows(tables)
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "rule", "column_name", F.col("violations").cast("long").alias("violations")
    )


def fill_defaults(name: str, df: DataFrame) -> DataFrame:
    """Missing values replaced by the schema defaults of table ``name``."""
    defaults = DEFAULTS.get(name, {})
    if not defaults:
        return df
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).cast(df.schema[c].dataType).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


# Fact tables are partitioned by calendar month of these columns when stored.
MONTH_PARTITIONS = {
    "sales_history": "date",
    "quality_metrics": "timestamp",
    "production_orders": "start_date",
}


def with_month(name: str, df: DataFrame) -> DataFrame:
    col = MONTH_PARTITIONS.get(name)
    if col is None:
        return df
    return df.withColumn("month", F.date_format(F.col(col), "yyyy-MM"))
