"""Typed scans of the plant's tables.

A tables folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``
(a single file or a directory of part files).  Scans always use the declared schema
from :mod:`kandis.sources.schemas`; with ``verify=True`` the files' own schema is
compared first, so a delivery with renamed or retyped columns fails loudly instead
of turning into nulls.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kandis.sources.schemas import SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` when any file's schema differs from ``declared``."""
    partitions = {f.name for f in spark.read.parquet(path).schema} - {f.name for f in declared}
    read = spark.read.option("basePath", path) if partitions else spark.read

    def check(file: str) -> None:
        found = read.parquet(file).schema
        if _shape(found) != _shape(declared):
            raise SchemaMismatch(f"{file}: found {_shape(found)}, declared {_shape(declared)}")

    with ThreadPool(16) as pool:
        pool.map(check, spark.read.parquet(path).inputFiles())


def load_table(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = "parquet",
    verify: bool = False,
) -> DataFrame:
    """Scan table ``name`` stored at ``path`` with its declared schema.

    Every stored row comes back unchanged, repeats included.
    """
    schema = SCHEMAS[name]
    if verify and fmt == "parquet":
        check_schema(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).sales_history``.

    Each table is scanned once per ``Tables`` object, so every dataset built from
    the same object sees the same file listing.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, verify: bool = False):
        self.spark = spark
        self.tables_dir = tables_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            path = table_path(self.tables_dir, name)
            self._cache[name] = load_table(self.spark, path, name, verify=self.verify)
        return self._cache[name]


def write_table(df: DataFrame, path: str, name: str) -> None:
    """Replace table ``name`` at ``path`` with ``df``: missing values get the schema
    defaults and fact tables are partitioned by calendar month."""
    from kandis.operators.checks import fill_defaults, with_month

    out = with_month(name, fill_defaults(name, df))
    if "month" in out.columns:
        # Range-partition on (month, id): each task writes a contiguous slice of
        # months, so a month is split over several tasks when it is large and the
        # table does not end up as (tasks x months) small files.
        out.repartitionByRange("month", "id").write.mode("overwrite").partitionBy("month").parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)
