"""Jobs that write: defaults survive a write/read round trip, reruns change
nothing, reports carry the lookup rows, and the typed scan rejects a file with
another schema."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kandis.operators import checks
from kandis.operators import reports as report_ops
from kandis.operators import sales as sales_ops
from kandis.plans import quality, sales, tables
from kandis.sources.schemas import SCHEMAS
from kandis.sources.tables import SchemaMismatch, load_table


def test_bulk_load_round_trip_fills_defaults(spark, sf0001):
    target = tempfile.mkdtemp(prefix="kandis-store-")
    counts = {r.table_name: r.rows_written for r in tables.bulk_load_tables(spark, sf0001, target).collect()}
    src = tables.Tables(spark, sf0001)
    for name, n in counts.items():
        assert n == src[name].count(), name
    lines_back = spark.read.parquet(os.path.join(target, "production_lines"))
    assert lines_back.where(F.col("status").isNull() | F.col("efficiency_pct").isNull()).count() == 0
    sales_back = spark.read.parquet(os.path.join(target, "sales_history"))
    assert "month" in sales_back.columns
    assert sales_back.drop("month").exceptAll(src.sales_history).count() == 0
    again = {r.table_name: r.rows_written for r in tables.bulk_load_tables(spark, sf0001, target).collect()}
    assert again == counts


def test_fill_defaults_on_made_up_rows(spark):
    df = spark.createDataFrame([(1, "L", "gummy", 100, None, None)], SCHEMAS["production_lines"])
    row = checks.fill_defaults("production_lines", df).collect()[0]
    assert row.status == "running" and row.efficiency_pct == 95.0


def test_sales_ingest_rerun_is_unchanged(spark, sf0001):
    target = tempfile.mkdtemp(prefix="kandis-ingest-")
    rows = sorted(tables.sales_ingest(spark, sf0001, target).collect())
    assert len({r.id for r in rows}) == len(rows)
    quarantine = spark.read.parquet(os.path.join(target, "disposition=quarantine"))
    assert quarantine.where(F.col("reason") != "unknown_product").count() == 0
    assert sorted(tables.sales_ingest(spark, sf0001, target).collect()) == rows


def test_sales_report_matches_lookup(spark, sf0001):
    t = tables.Tables(spark, sf0001)
    phrases = report_ops.search_phrases(spark, ["osterhase", "zzzz"])
    got = {r.search: json.loads(r.report) for r in report_ops.sales_lookup_report(
        t.sales_history, t.products, phrases, sales.YEAR_START, sales.YEAR_END).collect()}
    lookup = sales_ops.sales_history_lookup(t.sales_history, t.products, "osterhase", sales.YEAR_START, sales.YEAR_END)
    rows = lookup.orderBy("position").collect()
    totals = sales_ops.sales_history_totals(lookup).collect()[0]
    rep = got["osterhase"]
    assert rep["total_records_shown"] == totals.total_records_shown
    assert rep["total_quantity"] == totals.total_quantity
    assert rep["total_revenue"] == totals.total_revenue
    assert [s["product_name"] for s in rep["sales"]] == [r.product_name for r in rows[:20]]
    assert got["zzzz"]["sales"] == [] and got["zzzz"]["total_records_shown"] == 0


def test_line_report_lists_are_capped(spark, sf0001):
    out = quality.run_recent_readings(spark, sf0001)
    t = tables.Tables(spark, sf0001)
    docs = [json.loads(r.report) for r in report_ops.line_quality_report(t.quality_metrics, t.production_lines).collect()]
    assert docs and all(len(d["readings"]) <= 12 and len(d["anomaly_details"]) <= 10 for d in docs)
    assert {d["line_id"] for d in docs} == {r.line_id for r in out.select("line_id").distinct().collect()}
    first = docs[0]["readings"][0]
    assert len(first["timestamp"]) == 19 and "viscosity" in first


def test_typed_scan_rejects_another_schema(spark):
    folder = tempfile.mkdtemp(prefix="kandis-bad-")
    path = os.path.join(folder, "production_orders.parquet")
    spark.createDataFrame([(1, "x")], "id long, product_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "production_orders", verify=True)


def test_json_report_caps_and_orders_detail_rows(spark):
    summary = spark.createDataFrame([(1, "Linie A"), (2, "Linie B")], "k int, name string")
    detail = spark.createDataFrame([(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (1, 4, "d")], "k int, o int, v string")
    docs = {r.k: json.loads(r.report) for r in report_ops.json_report(summary, detail, ["k"], ["o"], 3).collect()}
    assert [x["v"] for x in docs[1]["rows"]] == ["a", "b", "c"] and docs[1]["name"] == "Linie A"
    assert docs[2]["rows"] == []
