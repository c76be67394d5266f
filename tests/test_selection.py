"""The choice of requests against all possible ones, and repeated ids against a full check."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kandis.operators import supply
from kandis.plans import tables
from kandis.sources import Tables


def _uses(rows, t, bom) -> dict:
    """Per request, what it takes of each material and line type."""
    uses = {r.request_id: {f"line {r.line_type}": r.quantity} for r in rows}
    for r in supply.material_requirements(t.production_requests, t.products, bom).collect():
        if r.request_id in uses:
            name = f"material {r.material}"
            uses[r.request_id][name] = uses[r.request_id].get(name, 0) + r.needed
    return uses


def _feasible(chosen, uses, amounts) -> bool:
    total = {}
    for r in chosen:
        for name, amount in uses[r.request_id].items():
            total[name] = total.get(name, 0) + amount
    return all(x <= amounts.get(name, float("inf")) * (1 + 1e-9) for name, x in total.items())


def test_new_files_are_compared_with_earlier_ids(spark, tmp_path):
    source, target = tmp_path / "in", str(tmp_path / "out")
    sales = Tables(spark, os.path.join(data_root(), "sf0.001")).sales_history

    def deliver(ids):
        one = sales.limit(1).drop("id").crossJoin(spark.createDataFrame([(i,) for i in ids], "id long"))
        one.select(sales.columns).coalesce(1).write.mode("append").parquet(str(source / "sales_history.parquet"))
        return {r.delivery: tuple(r[1:]) for r in tables.delivered_ids(spark, str(source), "sales_history", target).collect()}

    first = deliver([1, 2, 2, 40_000, 0, -5, None])
    assert list(first.values()) == [(6, 1, 0)]
    second = deliver([2, 3, 32_768, 40_000, 40_000, -5])
    assert first.items() <= second.items() and sorted(second.values()) == [(6, 1, 0), (6, 1, 3)]
    stored = spark.read.parquet(str(source / "sales_history.parquet"))
    repeats = stored.agg(F.count("id") - F.count_distinct("id")).first()[0]
    assert repeats == sum(within + before for _, within, before in second.values())
    assert tables.delivered_ids(spark, str(source), "sales_history", target).count() == 2
