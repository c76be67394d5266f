"""Physical plans: date filters reach the Parquet scan, only needed columns are
read, batch jobs run without Python evaluation and nothing becomes a cartesian
product."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import kandis.plans

# Jobs whose work is a Python model fit or a streaming state function.
PYTHON_JOBS = {"demand_forecast"}
# Jobs that write and read back output, or run streams, and are checked elsewhere.
SKIP = {
    "activity_log", "tail_events", "agent_status_stream", "readings_stream_ingest",
    "reading_alerts_hourly_stream", "temperature_escalation_stream", "workflow_state_stream",
    "approvals_stream", "bulk_load_tables", "sales_ingest", "erp_extract_files", "dashboard_refresh",
    "validate_tables", "production_feasibility", "sales_lookup_report", "line_quality_report",
    "purchase_orders", "shortfall_purchase_orders", "scheduled_production", "notification_outbox",
    "reading_status_model",
}


def _jobs():
    out = []
    for info in pkgutil.iter_modules(kandis.plans.__path__):
        mod = importlib.import_module(f"kandis.plans.{info.name}")
        for attr in sorted(dir(mod)):
            name = attr[4:]
            if attr.startswith("run_") and name not in SKIP:
                out.append(pytest.param(getattr(mod, attr), name, id=name))
    return out


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,name", _jobs())
def test_no_cartesian_and_no_row_python(spark, sf0001, job, name):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name not in PYTHON_JOBS:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_sales_date_range_is_pushed_to_the_scan(spark, sf0001):
    from kandis.plans import sales

    plan = _plan(sales.run_top_products(spark, sf0001))
    scan = [line for line in plan.splitlines() if "sales_history" in line and "FileScan" in line]
    assert scan and "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2025-01-01)" in scan[0]
    assert "ReadSchema: struct<id:bigint,product_id:bigint,date:date,quantity:bigint,revenue:double>" in scan[0]


def test_feasibility_reads_each_table_a_few_times(spark, sf0001):
    from kandis.plans import planning
    from kandis.sources.tables import Tables

    plan = planning.feasibility_from(spark, Tables(spark, sf0001))._jdf.queryExecution().sparkPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert 0 < sum("production_requests" in line for line in scans) <= 6
    assert len(scans) <= 31


def test_newest_readings_use_a_group_limit(spark, sf0001):
    from kandis.plans import quality

    plan = _plan(quality.run_recent_readings(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_command_line_lists_every_job(capsys):
    from kandis.__main__ import jobs, main

    names = set(jobs())
    assert {"top_products", "production_feasibility", "activity_log", "reading_status_model"} <= names
    main(["list"])
    out = capsys.readouterr().out
    assert "top_products:" in out and len(out.splitlines()) == len(names)
