"""Jobs that SQL can't state, against plain loops over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kandis.operators import easter, stock, supply
from kandis.operators.planning import material_needs_per_day
from kandis.plans import planning, quality, sales
from kandis.sources import Tables
from kandis.storage import job_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_schedule_takes_the_first_free_days(spark, folder):
    t, as_of = Tables(spark, folder), dt.date(2026, 3, 26)
    lines = {r.id: r for r in t.production_lines.collect() if r.status == "running" and r.capacity_per_hour * r.efficiency_pct > 0}
    busy = defaultdict(set)
    for o in t.production_orders.where("status in ('planned', 'in_progress')").collect():
        busy[o.line_id] |= {o.start_date + dt.timedelta(i) for i in range((o.end_date - o.start_date).days + 1)}
    bom = supply.bom_frame(spark)
    leads = defaultdict(int)
    for r in supply.material_availability(t.production_requests, t.products, t.raw_materials, bom).where("not sufficient").collect():
        leads[r.request_id] = max(leads[r.request_id], r.lead_time_days)
    known = {r.request_id for r in supply.resolve_products(t.production_requests, t.products).collect()}
    expected = {}
    for r in sorted(t.production_requests.collect(), key=lambda r: (r.due_date, r.request_id)):
        options = []
        for line in lines.values():
            if line.type == r.line_type and r.request_id in known and r.quantity > 0:
                days = math.ceil(round(r.quantity / (line.capacity_per_hour * line.efficiency_pct / 100) / 24, 9))
                first = as_of + dt.timedelta(leads[r.request_id])
                while taken := [d for i in range(days) if (d := first + dt.timedelta(i)) in busy[line.id]]:
                    first = taken[-1] + dt.timedelta(1)
                options.append((first + dt.timedelta(days - 1), line.id, first))
        expected[r.request_id] = (None, None, None, None)
        if options:
            last, line, first = min(options)
            busy[line] |= {first + dt.timedelta(i) for i in range((last - first).days + 1)}
            expected[r.request_id] = (line, first, last, max(0, (last - r.due_date).days))
    found = planning.run_line_schedule(spark, folder).collect()
    assert {r.request_id: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_stock_follows_needs_and_purchases(spark, folder):
    t, first, last = Tables(spark, folder), dt.date(2026, 3, 26), dt.date(2026, 6, 30)
    needs = {(r.material_id, r.start_date): float(r._day_need) for r in material_needs_per_day(t.production_orders, t.products, t.raw_materials, supply.bom_frame(spark)).collect()}
    found = {(r.material_id, r.day): r for r in planning.run_stock_simulation(spark, folder).collect()}
    materials = t.raw_materials.collect()
    assert len(found) == 97 * len(materials)
    for m in materials:
        level, way = m.current_stock, {}
        for day in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
            r = found[m.id, day]
            level += way.pop(day, 0) - needs.get((m.id, day), 0)
            assert (r.stock, r.stocked_out) == (pytest.approx(level, abs=1e-3), r.stock < 0)
            if r.ordered:
                assert level + sum(way.values()) <= 1.5 * m.reorder_point + 1e-3 < level + sum(way.values()) + r.ordered + 2e-3
                assert level + sum(way.values()) + r.ordered - m.reorder_point <= 1.5 * m.reorder_point + 1e-3
                assert r.ordered / m.reorder_point == pytest.approx(round(r.ordered / m.reorder_point))
                way[day + dt.timedelta(max(1, m.lead_time_days))] = r.ordered
            else:
                assert m.reorder_point <= 0 or level + sum(way.values()) > 1.5 * m.reorder_point - 1e-3
    bought = spark.read.parquet(job_folder(spark, "stock_simulation", folder) + "/purchases")
    assert bought.where("arrival_day > order_day").count() == bought.count() == sum(r.ordered > 0 for r in found.values()) > 0


def test_drift_equals_the_sequential_sums(spark, folder):
    readings, since = Tables(spark, folder).quality_metrics.collect(), dt.datetime(2026, 2, 1)
    expected = {}
    values = defaultdict(list)
    for r in sorted(readings, key=lambda r: (r.timestamp, r.id)):
        for m in ("temperature_c", "humidity_pct", "weight_deviation_pct", "viscosity", "defect_rate_pct"):
            if r[m] is not None:
                values[r.line_id, m].append((r.timestamp, r[m]))
    for key, series in values.items():
        usual = [v for at, v in series if at < since]
        if len(set(usual)) < 2:
            continue
        mean, sd = statistics.fmean(usual), statistics.stdev(usual)
        sums, began, found = {"up": 0.0, "down": 0.0}, {}, (None, None, None)
        for at, v in series:
            if at >= since and not found[0]:
                z = max(-3, min(3, (v - mean) / sd))
                for name, step in (("up", z - 0.5), ("down", -z - 0.5)):
                    if sums[name] == 0:
                        began[name] = at
                    sums[name] = max(0.0, sums[name] + step)
                    if sums[name] > 10 and not found[0]:
                        found = (name, began[name], at)
        expected[key] = (pytest.approx(mean), pytest.approx(sd), *found)
    found = quality.run_line_drift(spark, folder).collect()
    assert {(r.line_id, r.measure): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)
    assert any(r.direction for r in found)


def test_easter_dates_and_backtest(spark, folder):
    known = {1961: (4, 2), 1981: (4, 19), 2000: (4, 23), 2008: (3, 23), 2024: (3, 31), 2025: (4, 20), 2026: (4, 5), 2027: (3, 28), 2038: (4, 25), 2049: (4, 18), 2076: (4, 19)}
    assert {y: (easter.easter_sunday(y).month, easter.easter_sunday(y).day) for y in known} == known
    sales.run_easter_projection(spark, folder)
    errors = spark.read.parquet(job_folder(spark, "easter_projection", folder) + "/backtest").first()
    assert 0 < errors.easter_error < errors.month_error
