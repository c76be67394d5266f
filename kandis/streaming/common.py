"""Shared pieces of the streaming jobs: file sources, idempotent batch sinks, runs.

Sources read a table's Parquet files as a stream with the declared schema.  Sinks
either use Spark's file sink (exactly-once through its metadata log) or
``foreachBatch`` writing each micro-batch into its own ``batch_id=<n>`` partition
with overwrite, so a retried batch replaces its own earlier attempt and never adds
rows twice.  Readers of such tables take, per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kandis.storage import path_exists
from kandis.sources.schemas import SCHEMAS
from kandis.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The table's Parquet files as a stream with the declared schema.

    A table stored as a folder is watched as a folder; a table stored as a single
    file is watched through its parent folder with a file-name filter.  Files are read
    whatever their age: a backfill may carry old file times.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    parent, base = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", base).load(parent)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint``)."""
    run_all_to_end({checkpoint: writer})


def run_all_to_end(writers: dict[str, DataStreamWriter]) -> None:
    """Run independent streams side by side, each with the checkpoint that names it.

    A stream that fails stops no other; failures are reported once all have ended.
    """
    failed = {}
    queries = {}
    for checkpoint, writer in writers.items():
        try:
            queries[checkpoint] = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        except Exception as error:
            failed[checkpoint] = error
    for checkpoint, query in queries.items():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            failed[checkpoint] = error
    if failed:
        raise RuntimeError(f"streams failed: {failed}")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block keep their state in RocksDB, which states with timers need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def batch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{path.rstrip('/')}/batch_id={batch_id}"
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)

    return write


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written by :func:`batch_writer` (with their ``batch_id``), or None."""
    if not path_exists(spark, path):
        return None
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the latest batch for every key."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
