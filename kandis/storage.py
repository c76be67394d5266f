"""Where jobs keep their outputs, checkpoints and streaming state.

Everything goes under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory).
When neither is set, the job sets the checkpoint directory to a folder inside the
session's warehouse directory, which is shared storage on a cluster.  Each job and
input folder gets its own sub-folder, named from the package version and a hash
of the input path, so rerunning a job on the same input resumes from its
checkpoints and a job over another input never mixes with it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kandis import __version__


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # setCheckpointDir adds a per-application sub-folder; keep its stable parent.
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_kandis_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _input_tag(tables_dir: str) -> str:
    norm = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Folder for one job's outputs and state over one input folder.

    The package version is part of the path: a release that changes a streaming
    plan starts from fresh checkpoints instead of failing on incompatible state.
    """
    return f"{checkpoint_root(spark)}/kandis/{__version__}/{job}/{_input_tag(tables_dir)}"


def _hadoop(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _hadoop(spark, path)
    return bool(fs.exists(at))


def record_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """Folder of a table of records that outlives releases of this package."""
    return f"{checkpoint_root(spark)}/kandis/records/{name}/{_input_tag(tables_dir)}"


def append_new(spark: SparkSession, df, path: str) -> None:
    """Append the rows of ``df`` whose ``record_key`` is not in the table at ``path`` yet.

    Rerunning a job therefore appends nothing twice.
    """
    if path_exists(spark, path):
        df = df.join(spark.read.parquet(path).select("record_key"), "record_key", "left_anti")
    df.write.mode("append").parquet(path)


#: The folder of the innermost :func:`intermediate_tables`.
_FOLDER: ContextVar[str | None] = ContextVar("folder", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Tables that are materialized inside this block are deleted at its end.

    What is built from them must be written before, by an action or with ``outlive``.
    """
    folder = f"{checkpoint_root(spark)}/kandis/_materialized/{uuid.uuid4().hex}"
    outer = _FOLDER.set(folder)
    try:
        yield
    finally:
        _FOLDER.reset(outer)
        fs, at = _hadoop(spark, folder)
        fs.delete(at, True)


def materialize(spark: SparkSession, df: DataFrame, outlive: bool = False) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and
    return a frame reading it, so a result used by several outputs is computed once.

    A written table is used rather than ``checkpoint()``, which computes an
    unpersisted plan twice (once to count it, once to save it).  The table is deleted with
    the others of its :func:`intermediate_tables` block; outside of one, or if it is to
    ``outlive`` the block, when the application ends.
    """
    folder = None if outlive else _FOLDER.get()
    path = f"{folder or checkpoint_root(spark) + '/kandis/_materialized'}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    if not folder:
        fs, at = _hadoop(spark, path)
        fs.deleteOnExit(at)
    return spark.read.parquet(path)
