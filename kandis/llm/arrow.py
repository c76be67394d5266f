"""Small helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def as_batch(schema: pa.Schema, **columns: Iterable) -> pa.RecordBatch:
    """One batch from a sequence or array for each column of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of all batches, one after the other."""
    for batch in batches:
        yield from batch.to_pylist()


def slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``size`` rows, which bounds what a step holds."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def in_batches(schema: pa.Schema, rows: Iterator[dict], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` rows, so that a long group never lies in memory whole."""
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def append_columns(
    frame: DataFrame, added: str, needs: str, compute: Callable[[list], list[Iterable]], size: int = 500
) -> DataFrame:
    """``frame`` with the columns that ``added`` declares, computed from column ``needs``.

    ``compute`` gets the values of up to ``size`` rows and returns one sequence for each new
    column.  Every row keeps its own columns, so no join is needed afterwards; columns of
    ``frame`` with an added name are replaced.
    """
    new = StructType.fromDDL(added)
    kept = frame.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new).types
        for part in slices(batches, size):
            found = [pa.array(x, kind) for x, kind in zip(compute(part[needs].to_pylist()), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, *found], names=[*part.schema.names, *new.names])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *new.fields]))
