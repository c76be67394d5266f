"""Incidents, batches, queues, agent runs and forecasts on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from kandis.operators import checks, demand, events, incidents, quality, sales
from kandis.plans import actions, planning
from kandis.sources.schemas import SCHEMAS

DAY = dt.datetime(2026, 3, 20)


def _readings(spark, *rows):
    """Readings from (minute, temperature, status) on line 1."""
    return spark.createDataFrame(
        [(i, 1, DAY + dt.timedelta(minutes=m), float(t), 45.0, 0.5, None, 2.0, s) for i, (m, t, s) in enumerate(rows)],
        SCHEMAS["quality_metrics"],
    )


def _orders(spark, *days):
    """Completed orders of 100 units on line 1 from (first, last) day of March 2026."""
    return spark.sql(" UNION ALL ".join(
        f"SELECT {i}L id, 1L line_id, 1L product_id, 100L quantity, date'2026-03-{a}' start_date, date'2026-03-{b}' end_date, 'completed' status"
        for i, (a, b) in enumerate(days)
    ))


def test_incident_goes_on_for_an_hour_after_each_flagged_reading(spark):
    readings = _readings(
        spark, (0, 31.5, "warning"), (60, 38, "critical"), (90, 60, "ok"), (121, 31.5, "warning"), (23 * 60 + 50, 34, "warning"), (24 * 60 + 10, 29, "warning"),
    )
    lines = spark.createDataFrame([(1, "L", "chocolate", 100, "running", 90.0)], SCHEMAS["production_lines"])
    orders = _orders(spark, (19, 20), (20, 20), (21, 22), (10, 19), (21, 20), (22, 21))
    found = incidents.quality_incidents(readings, lines, orders, quality.targets_frame(spark)).orderBy("started_at").collect()
    assert [(r.warnings, r.criticals, r.max_deviation, r.action, r.affected_orders) for r in found] == [
        (1, 1, 6.5, "STOP", 2), (1, 0, 0.0, "OK", 2), (2, 0, 2.5, "PAUSE", 4),
    ]


def test_batch_is_judged_by_the_readings_of_its_days(spark):
    readings = _readings(spark, (0, 31, "ok"), (24 * 60, 31, "warning"), (48 * 60 - 1, 31, "ok"), (48 * 60, 31, "critical"))
    products = spark.sql("SELECT 1L id, 3d unit_cost")
    got = {r.order_id: r for r in incidents.batch_release(_orders(spark, (20, 20), (20, 21), (21, 22), (10, 12), (21, 20)), readings, products).collect()}
    assert [got[i].decision for i in range(5)] == ["accept", "review", "quarantine", None, None]
    assert [got[i].readings for i in range(5)] == [1, 3, 3, 0, 0]
    assert (got[0].expected_scrap, got[0].scrap_cost, got[3].expected_scrap) == (2.0, 6.0, None)


def test_agent_run_spans_hours_and_a_failed_tool_does_not_end_it(spark):
    rows = [  # invented events: a run over three hours, an event before any start, and a run that fails
        (1, 10.0, "tool_call", "A", "early", None), (2, 20.0, "agent_start", "A", "How many?", None), (3, 4000.0, "tool_call", "A", "t", None),
        (4, 4000.0, "error", "A", "❌ t failed", 1.5), (5, 8000.0, "agent_end", "A", "done", 9.0), (5, 8000.0, "agent_end", "A", "done", 9.0),
        (6, 8001.0, "agent_start", "A", "Again?", None), (7, 8002.0, "error", "A", "broken", 1.0), (8, 1.0, "agent_start", "B", "Open?", None),
    ]
    log = spark.createDataFrame(rows, "seq long, timestamp double, event_type string, agent string, detail string, elapsed double")
    got = {r.run_id: (r.question, r.outcome, r.elapsed, r.tool_calls, r.tool_failures, r.tool_seconds) for r in events.agent_run_traces(log).collect()}
    assert got == {2: ("How many?", "complete", 9.0, 1, 1, 1.5), 6: ("Again?", "error", 1.0, 0, 0, 0.0), 8: ("Open?", "running", None, 0, 0, 0.0)}


def test_forecast_beats_repeating_last_year(spark, sf001):
    result = planning.run_demand_vs_capacity(spark, sf001)
    assert result.count() == 96 and not result.where("demand_units is null or capacity_units is null").count()
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    units = {(r.line_type, r.month): r.units for r in demand.monthly_units(read("sales_history"), read("products"), dt.date(2026, 4, 1)).collect()}
    tested = result.where("basis = 'backtest'").collect()
    sold = [units[r.line_type, r.month] for r in tested]
    before = [units[r.line_type, r.month.replace(year=r.month.year - 1)] for r in tested]
    assert sum(abs(r.demand_units - u) for r, u in zip(tested, sold)) <= sum(abs(b - u) for b, u in zip(before, sold))


def test_phrases_with_wildcards_or_no_match(spark):
    products = spark.sql("SELECT 1L id, 'Nuss 50%' name UNION ALL SELECT 2L, 'Milch'")
    sold = spark.sql("SELECT id, product_id, date'2025-05-01' date, quantity, revenue FROM VALUES "
                     "(1L, 1L, 5L, 1.005D), (1L, 1L, 5L, 1.005D), (2L, 2L, -2L, -1D) t(id, product_id, quantity, revenue)")
    phrases = spark.createDataFrame([("NUSS",), ("nuss",), ("nuss",), ("",), ("n%s_5",), ("zzz",)], "phrase string")
    got = {r.phrase: (r.total_records, r.total_quantity, r.total_revenue) for r in sales.sales_period_totals(phrases, sold, products, "2025-01-01", "2025-12-31").collect()}
    one = (1, 5, 1.01)
    assert got == {"NUSS": one, "nuss": one, "": (2, 3, 0.01), "n%s_5": one, "zzz": (0, 0, 0.0)}


def test_shared_log_gains_nothing_from_a_rerun(spark, sf0001):
    first = actions.run_factory_activity_log(spark, sf0001).count()
    again = actions.run_factory_activity_log(spark, sf0001)
    assert again.count() == first == again.dropDuplicates(["source", "record_id", "material_id"]).count()


def test_repeated_and_null_ids_are_counted_with_few_groups(spark):
    rows = spark.range(-5000, 5000).union(spark.createDataFrame([(None,), (None,), (7,), (-(2**63),), (2**63 - 1,), (-1,), (7,)], "id long")).coalesce(1)
    counted = checks._rows_beyond_ids(rows)
    assert counted.first().violations == 6 - 1
    assert checks._rows_beyond_ids(rows.limit(0)).first().violations == 0
    assert "count(distinct" not in counted._jdf.queryExecution().toString()
