"""Table jobs: typed load, load report, constraint report, bulk load and sales ingest.

Outputs are written under the job's folder (see :mod:`kandis.storage`).  They replace the
previous run's, but for the sales ingest, which adds what new files bring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kandis.operators import checks, deliveries
from kandis.operators.sales import unique_sales
from kandis.storage import job_folder, materialize
from kandis.streaming import common as streams
from kandis.sources.schemas import DOMAIN_TABLES, NULLABLE, SCHEMAS
from kandis.sources.tables import Tables, check_schema, load_table, table_path, write_table

ALL_TABLES = list(SCHEMAS)


def run_load_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production orders read with their declared schema, after checking the files."""
    name = "production_orders"
    return load_table(spark, table_path(tables_dir, name), name, verify=True)


def run_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return checks.table_counts({name: t[name] for name in ALL_TABLES})


def run_validate_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the violation report as a table and returns it."""
    t = Tables(spark, tables_dir)
    report = checks.validate_tables({name: t[name] for name in DOMAIN_TABLES})
    out = job_folder(spark, "validate_tables", tables_dir) + "/report"
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def bulk_load_tables(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Replace every table under ``target_dir`` with the input rows, defaults filled
    and facts partitioned by month; returns rows written per table."""
    t = Tables(spark, tables_dir)
    counts = []
    for name in ALL_TABLES:
        path = f"{target_dir.rstrip('/')}/{name}"
        write_table(t[name], path, name)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written")).select(
                F.lit(name).alias("table_name"), "rows_written"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_bulk_load_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bulk_load_tables(spark, tables_dir, job_folder(spark, "bulk_load_tables", tables_dir) + "/store")


def _stored_sales(spark: SparkSession, target: str) -> DataFrame:
    """Ingested sales with their ``reason``, ``disposition`` (accepted or quarantine) and ``month``."""
    added = [StructField(name, StringType()) for name in ("reason", "disposition", "month")]
    return spark.read.schema(StructType([*SCHEMAS["sales_history"].fields, *added])).parquet(target)


def _parts(rows: DataFrame) -> int:
    """Partitions in which tasks sort a quarter of what they read, however well it is compressed."""
    return 4 * rows.rdd.getNumPartitions()


def _add_sales(spark: SparkSession, sales: DataFrame, target: str) -> None:
    """Append the sales that are not stored yet; reads and writes only their months.

    A retry after a failure leaves out what the first attempt wrote.
    """
    new = materialize(spark, sales.withColumn("month", F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated"))))
    months = [r["month"] for r in new.select("month").distinct().collect()]
    stored = _stored_sales(spark, target).where(F.col("month").isin(months)).select("disposition", "id")
    new.join(stored, ["disposition", "id"], "left_anti").repartitionByRange(_parts(new), "disposition", "month", "id").write.mode(
        "append"
    ).partitionBy("disposition", "month").parquet(target)


def sales_ingest(spark: SparkSession, tables_dir: str, target_dir: str) -> DataFrame:
    """Ingest newly delivered sales files: each id once, unknown products quarantined with a
    reason, accepted rows partitioned by month.

    A checkpoint in ``target_dir`` remembers the files.  Sales held back for an unknown
    product are accepted by the first run after the product is in the catalogue.
    """
    check_schema(spark, table_path(tables_dir, "sales_history"), SCHEMAS["sales_history"])
    known = Tables(spark, tables_dir).products.select(F.col("id").alias("product_id"))
    target, columns = target_dir.rstrip("/"), SCHEMAS["sales_history"].fieldNames()

    def ingest(batch: DataFrame, batch_id: int) -> None:
        found = F.col("_known").isNotNull()
        flagged = unique_sales(batch.repartition(_parts(batch), "id")).join(known.distinct().withColumn("_known", F.lit(True)), "product_id", "left")
        _add_sales(spark, flagged.select(
            *columns, F.when(~found, "unknown_product").alias("reason"), F.when(found, "accepted").otherwise("quarantine").alias("disposition"),
        ), target)

    streams.run_to_end(streams.table_stream(spark, tables_dir, "sales_history").writeStream.foreachBatch(ingest), f"{target}/_checkpoint")
    stored = _stored_sales(spark, target)
    held = stored.where("disposition = 'quarantine'").join(known, "product_id", "left_semi")
    if not held.isEmpty():
        # Only accepted sales that were held back before are compared, not all of them.
        accepted = stored.where("disposition = 'accepted'").select("id", "month").join(held.select("id", "month"), ["id", "month"], "left_semi")
        released = held.join(accepted, ["id", "month"], "left_anti")
        if not released.isEmpty():
            _add_sales(spark, released.select(*columns, F.lit(None).cast("string").alias("reason"), F.lit("accepted").alias("disposition")), target)
    return _stored_sales(spark, target).where("disposition = 'accepted'").select(*columns)


def quarantined_sales(spark: SparkSession, target_dir: str) -> DataFrame:
    """Sales held back with their ``reason``, but for those accepted since."""
    stored = _stored_sales(spark, target_dir)
    accepted = stored.where("disposition = 'accepted'").select("id", "month")
    return stored.where("disposition = 'quarantine'").join(accepted, ["id", "month"], "left_anti").drop("disposition", "month")


def run_sales_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_ingest(spark, tables_dir, job_folder(spark, "sales_ingest", tables_dir) + "/sales")


def delivered_ids(spark: SparkSession, tables_dir: str, table: str, target_dir: str) -> DataFrame:
    """Repeated ids of every file that ``table`` has been delivered in so far.

    Each run reads files that are new since the last one, and compares them with the stored
    bitmaps of earlier ids.  See :func:`kandis.operators.deliveries.repeated_ids`.
    """
    bitmaps, report = f"{target_dir}/bitmaps", f"{target_dir}/report"

    def check(batch: DataFrame, batch_id: int) -> None:
        streams.batch_writer(bitmaps)(deliveries.id_bitmaps(batch), batch_id)
        stored = spark.read.schema(f"{deliveries.BITMAPS}, batch_id long").parquet(bitmaps)
        found = deliveries.repeated_ids(stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id))
        streams.batch_writer(report)(found, batch_id)

    rows = streams.table_stream(spark, tables_dir, table).select("id", F.col("_metadata.file_name").alias("delivery"))
    streams.run_to_end(rows.writeStream.foreachBatch(check), f"{target_dir}/_checkpoint")
    return spark.read.parquet(report).select("delivery", "rows", "repeated_within", "seen_before")


def run_delivered_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated sale ids per delivered file."""
    return delivered_ids(spark, tables_dir, "sales_history", job_folder(spark, "delivered_ids", tables_dir))


LOAD_TABLE_SQL = "SELECT * FROM production_orders"

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in ALL_TABLES
)

BULK_LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}" for name in ALL_TABLES
)

DELIVERED_IDS_SQL = """
SELECT 'sales_history.parquet' AS delivery, count(id) AS rows, count(id) - count(DISTINCT id) AS repeated_within, 0 AS seen_before
FROM sales_history"""

SALES_INGEST_SQL = "SELECT DISTINCT s.* FROM sales_history s WHERE s.product_id IN (SELECT id FROM products)"


def _validate_sql() -> str:
    parts = []
    for name in DOMAIN_TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        parts.append(
            f"SELECT '{name}' AS table_name, 'primary_key' AS rule, 'id' AS column_name, "
            f"count(*) - count(DISTINCT id) AS violations FROM {name}"
        )
        for c in cols:
            if (name, c) not in NULLABLE:
                parts.append(
                    f"SELECT '{name}', 'not_null', '{c}', count(*) FILTER (WHERE \"{c}\" IS NULL) FROM {name}"
                )
        if name == "products":
            parts.append("SELECT 'products', 'unique', 'sku', count(*) - count(DISTINCT sku) FROM products")
    for child, col, parent in checks.FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}', 'foreign_key', '{col}', count(*) FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent})"
        )
    return "\nUNION ALL\n".join(parts)


VALIDATE_TABLES_SQL = _validate_sql()
