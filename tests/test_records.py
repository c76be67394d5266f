"""Outboxes, late deliveries and schema checks, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from kandis.operators import planning, sales
from kandis.plans import actions, tables
from kandis.sources.schemas import SCHEMAS
from kandis.sources.tables import SchemaMismatch, load_table
from kandis.storage import record_folder
from kandis.streaming import readings, workflow


def test_changed_notification_is_a_new_record_and_a_rerun_is_not(spark):
    folder = tempfile.mkdtemp(prefix="kandis-outbox-")
    note = lambda health: spark.createDataFrame([(1, health, f"Line 1 is {health}")], "request_id long, message string, detail string")
    for health in ("warning", "warning", "critical"):
        actions._publish(spark, "notes", folder, note(health))
    outbox = spark.read.parquet(record_folder(spark, "notes", folder))
    log = spark.read.parquet(record_folder(spark, "action_log", folder))
    assert sorted(r.message for r in outbox.collect()) == ["critical", "warning"]
    assert sorted(r["data"]["message"] for r in log.collect()) == ["critical", "warning"]


def test_orders_with_one_number_are_both_kept(spark):
    folder = tempfile.mkdtemp(prefix="kandis-outbox-")
    rows = [(1, "PO-00000001"), (2, "PO-00000001")]
    actions._publish(spark, "orders", folder, spark.createDataFrame(rows, "request_id long, po_number string"))
    assert spark.read.parquet(record_folder(spark, "orders", folder)).count() == 2


def test_late_file_and_late_event_change_a_finished_run(spark):
    root, state = tempfile.mkdtemp(prefix="kandis-late-"), tempfile.mkdtemp(prefix="kandis-late-state-")
    schema = SCHEMAS["workflow_events"]
    names = schema.fieldNames()
    path = os.path.join(root, "workflow_events.parquet")

    def deliver(*events):
        base = spark.createDataFrame([(e["seq"], e["ts"], e["event"], e.get("steps"), e.get("step")) for e in events],
                                     "seq long, ts string, event string, steps array<string>, step string")
        full = base.withColumns({"ts": F.col("ts").cast("timestamp"), "run_id": F.lit("r")})
        missing = {f.name: F.lit(None).cast(f.dataType) for f in schema if f.name not in full.columns}
        full.withColumns(missing).select(*names).coalesce(1).write.mode("append").parquet(path)

    deliver({"seq": 1, "ts": "2026-01-01", "event": "pipeline_start", "steps": ["a", "b"]},
            {"seq": 9, "ts": "2026-03-30", "event": "pipeline_complete"})
    workflow.workflow_state_stream(spark, root, state)
    before = set(os.listdir(path))
    deliver({"seq": 2, "ts": "2026-01-02", "event": "step_complete", "step": "a"})
    old = time.time() - 30 * 86400
    for name in set(os.listdir(path)) - before:
        os.utime(os.path.join(path, name), (old, old))
    states = workflow.workflow_state_stream(spark, root, state).collect()
    assert {r.step: r.state for r in states} == {"a": "complete", "b": "pending"}


def test_state_of_a_finished_run_is_forgotten_and_its_result_stays(spark):
    root, state = tempfile.mkdtemp(prefix="kandis-old-"), tempfile.mkdtemp(prefix="kandis-old-state-")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["workflow_events"])

    def deliver(run, seq, event, steps=None, step=None):
        row = {"seq": seq, "ts": dt.datetime(2026, 1, seq), "run_id": run, "event": event, "steps": steps, "step": step}
        frame = spark.createDataFrame([tuple(row.get(f) for f in SCHEMAS["workflow_events"].fieldNames())], fields)
        frame.coalesce(1).write.mode("append").parquet(os.path.join(root, "workflow_events.parquet"))
        kept = workflow.workflow_state_stream(spark, root, state, late=dt.timedelta(0), keep=dt.timedelta(0)).collect()
        return {(r.run_id, r.step): r.state for r in kept}

    deliver("old", 1, "pipeline_start", ["a"])
    assert deliver("new", 2, "pipeline_start", ["a"]) == {("old", "a"): "pending", ("new", "a"): "pending"}
    # The timer has run out, so the old run's declaration is no longer known.
    assert deliver("old", 3, "step_complete", step="a") == {("old", "a"): "pending", ("new", "a"): "pending"}


def test_file_without_a_column_is_refused(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="kandis-schema-"), "products.parquet")
    products = spark.read.parquet(os.path.join(sf0001, "products.parquet"))
    products.write.parquet(path)
    assert load_table(spark, path, "products", verify=True).count() == products.count()
    products.drop("sku").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        load_table(spark, path, "products", verify=True)


def test_stock_that_covers_need_and_reorder_point_orders_nothing(spark):
    plan = spark.sql("SELECT 1L material_id, 'Kakao' name, 100d total_need, 50000d current_stock, "
                     "cast(null as date) stockout_date, cast(null as date) order_by_date")
    materials = spark.sql("SELECT 1L id, 'kg' unit, 1000d reorder_point, 2d unit_cost, 1L supplier_id")
    suppliers = spark.sql("SELECT 1L id, 'S' name, 0.9d reliability_score")
    assert planning.reorder_plan(plan, materials, suppliers, "2026-03-26").first().order_quantity == 0


def test_lookup_without_limit_totals_the_period(spark, sf0001):
    read = lambda name: spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
    capped, whole = (
        sales.sales_history_totals(sales.sales_history_lookup(
            read("sales_history"), read("products"), "a", "2024-01-01", "2024-12-31", limit=n)).first()
        for n in (100, None)
    )
    assert capped.total_records_shown == 100 < whole.total_records_shown


def test_readings_of_unknown_lines_first_and_sent_again(spark):
    root, state = tempfile.mkdtemp(prefix="kandis-unknown-"), tempfile.mkdtemp(prefix="kandis-unknown-state-")
    spark.createDataFrame([], SCHEMAS["production_lines"]).write.parquet(os.path.join(root, "production_lines.parquet"))
    columns = [f"cast({v} as {f.dataType.simpleString()}) {f.name}" for f, v in zip(
        SCHEMAS["quality_metrics"], ("id", 99, "'2026-01-01 08:00:00'", 30, 50, 0, "null", 0, "'ok'"), strict=True)]
    for first in (7, 3, 9):  # the same reading under three ids, in three deliveries
        spark.range(first, first + 1).selectExpr(*columns).write.mode("append").parquet(os.path.join(root, "quality_metrics.parquet"))
        assert readings.readings_stream_ingest(spark, root, state).count() == 0
    assert [r.id for r in readings.quarantined_readings(spark, state).collect()] == [3]


def test_sales_ingest_touches_only_what_a_new_file_brings(spark):
    root, target = tempfile.mkdtemp(prefix="kandis-sales-"), tempfile.mkdtemp(prefix="kandis-sales-out-")
    files = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(target) for f in names if f.endswith(".parquet")}

    def deliver(name, **values):
        columns = [f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}" for f in SCHEMAS[name]]
        spark.range(1).selectExpr(*columns).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))

    ingest = lambda: sorted(r.id for r in tables.sales_ingest(spark, root, target).collect())
    deliver("products", id=1)
    deliver("sales_history", id=1, product_id=1, date="'2026-01-05'")
    deliver("sales_history", id=2, product_id=7, date="'2026-01-06'")
    assert ingest() == [1] and [(r.id, r.reason) for r in tables.quarantined_sales(spark, target).collect()] == [(2, "unknown_product")]
    before = files()
    deliver("sales_history", id=1, product_id=1, date="'2026-01-05'")
    deliver("sales_history", id=3, product_id=1, date="'2026-02-05'")
    assert ingest() == [1, 3]
    after = files()
    assert before.items() <= after.items() and all("month=2026-02" in f for f in after.keys() - before.keys())
    deliver("products", id=7)
    assert ingest() == [1, 2, 3] and tables.quarantined_sales(spark, target).isEmpty()


def test_sales_of_one_month_are_written_by_several_tasks(spark):
    root, target = tempfile.mkdtemp(prefix="kandis-month-"), tempfile.mkdtemp(prefix="kandis-month-out-")
    spark.range(1).selectExpr("id").write.parquet(os.path.join(root, "products.parquet"))
    values = ("id", 0, "'2026-01-05'", 1, 2, "'online'", "'north'")
    columns = [f"cast({v} as {f.dataType.simpleString()}) {f.name}" for f, v in zip(SCHEMAS["sales_history"], values, strict=True)]
    spark.range(0, 4000, 1, 1).selectExpr(*columns).write.parquet(os.path.join(root, "sales_history.parquet"))
    assert tables.sales_ingest(spark, root, target).count() == 4000
    stored = spark.read.parquet(target).groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in stored.collect()) < 2000
