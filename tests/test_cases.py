"""Hand-built cases for thresholds, boundaries and the worked examples of the
plant's rules.  Names and values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from kandis.functions.asof import totals_as_of
from kandis.operators import dashboard, erp, planning, quality, sales, search, supply
from kandis.sources.schemas import SCHEMAS


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def lines_frame(spark, rows=None):
    rows = rows or [
        (1, "Schoko 1", "chocolate", 2000, "running", 94.5),
        (2, "Schoko 2", "chocolate", 1800, "running", 91.2),
        (3, "Gummi 1", "gummy", 1000, "maintenance", 90.0),
        (4, "Pack 1", "packaging", 1000, "running", 90.0),
        (5, "Pack 2", "packaging", 1000, "running", 90.0),
    ]
    return frame(spark, "production_lines", rows)


def reading(i, line, minute, temp, status="ok", day=dt.datetime(2026, 3, 20)):
    return (i, line, day + dt.timedelta(minutes=minute), temp, 45.0, 0.5, None, 0.2, status)


def test_trend_boundaries_and_anomaly_counts(spark):
    rows = []
    # Line 1: exactly 3 readings -> stable whatever the values.
    rows += [reading(i, 1, i, 40.0 + i) for i in range(3)]
    # Line 2: exactly 4 readings -> older mean is 0, so a large positive recent mean rises.
    rows += [reading(10 + i, 2, i, 31.0) for i in range(4)]
    # Line 3 (packaging here): 8 readings, newest four 1.5 above older four -> stable.
    rows += [reading(20 + i, 4, i, 20.0) for i in range(4)] + [reading(24 + i, 4, 10 + i, 21.5) for i in range(4)]
    # Line 5: 8 readings falling by 1.6, plus 11 flagged among the newest 48.
    rows += [reading(40 + i, 5, i, 22.0) for i in range(4)] + [reading(44 + i, 5, 10 + i, 20.4) for i in range(4)]
    rows += [reading(60 + i, 5, -100 - i, 20.0, "warning") for i in range(11)]
    df = frame(spark, "quality_metrics", rows)
    got = {r.line_id: r for r in quality.anomaly_summary(df, lines_frame(spark)).collect()}
    assert got[1].temperature_trend == "stable"
    assert got[2].temperature_trend.startswith("RISING")
    assert got[4].temperature_trend == "stable"
    assert got[5].temperature_trend.startswith("FALLING")
    assert got[5].anomalies_found == 11
    details = quality.anomaly_details(df, lines_frame(spark)).where("line_id = 5").collect()
    assert len(details) == 10 and sorted(r.rank for r in details) == list(range(1, 11))


def test_stock_bands_and_alerts(spark):
    mats = frame(spark, "raw_materials", [
        (1, "A", "kg", 999.0, 1000.0, 5, 1, 2.0),
        (2, "B", "kg", 1000.0, 1000.0, 5, 1, 2.0),
        (3, "C", "kg", 1500.0, 1000.0, 5, 1, 2.0),
        (4, "D", "kg", 2000.0, 1000.0, 5, 1, 2.0),
        (5, "E", "kg", 2500.0, 1000.0, 5, 1, 2.0),
        (6, "F", "kg", 10.0, 0.0, 5, 1, 2.0),
        (7, "G", "kg", 1.0, 1000.0, 5, 99, 2.0),
    ])
    sups = frame(spark, "suppliers", [(1, "S", "t", 0.9, 3, "DE", None)])
    status = {r.material_id: r.stock_status for r in supply.inventory_status(mats, sups).collect()}
    assert status[1].startswith("CRITICAL") and status[2].startswith("LOW") and status[3] == "OK"
    assert status[4] == "OK" and status[5].startswith("GOOD") and status[6] is None and 7 not in status
    alerts = supply.reorder_alerts(mats, sups).orderBy("position").collect()
    assert [r.material_id for r in alerts] == [1, 2, 3]
    assert [r.urgency for r in alerts] == ["CRITICAL", "WARNING", "WARNING"]
    assert alerts[0].current_stock_text == "999.0 kg" and alerts[0].estimated_cost == 2000.0
    # The headline count has no supplier check, so material 7 counts too.
    assert dashboard.kpi_inventory_alerts(mats).collect()[0].inventory_alerts == 4


def test_bom_worked_example(spark):
    products = frame(spark, "products", [(7, "Osterhase Gold", "Saisonware", "SKU-7", True, "easter", 150.0, 180, 1.0, 2.0)])
    requests = frame(spark, "production_requests", [
        (1, "osterhase", None, 200000, "chocolate", dt.date(2026, 4, 30)),
        (2, "OSTERHASE", None, 250000, "chocolate", dt.date(2026, 4, 30)),
        (3, "nothing", None, 5, "chocolate", dt.date(2026, 4, 30)),
    ])
    mats = frame(spark, "raw_materials", [
        (1, "Kakaobohnen Ernte", "kg", 12500.0, 100.0, 10, 1, 1.0),
        (2, "Kristallzucker fein", "kg", 50000.0, 100.0, 5, 1, 1.0),
        (3, "Kakaobutter", "kg", 9000.0, 100.0, 5, 1, 1.0),
        (4, "Vollmilchpulver", "kg", 9000.0, 100.0, 5, 1, 1.0),
        (5, "Verpackungsfolie", "Rolle", 1000.0, 100.0, 5, 1, 1.0),
    ])
    bom = supply.bom_frame(spark)
    need = {(r.request_id, r.material): r for r in supply.material_requirements(requests, products, bom).collect()}
    assert need[(1, "Kakaobohnen (Rohkakao)")].weight_kg == 30000.0
    assert [need[(1, m)].needed for m in ["Kakaobohnen (Rohkakao)", "Kristallzucker", "Kakaobutter", "Vollmilchpulver", "Verpackungsfolie (Rolle)"]] == [10500.0, 9000.0, 4500.0, 3600.0, 400.0]
    assert not any(k[0] == 3 for k in need)
    avail = {(r.request_id, r.material): r for r in supply.material_availability(requests, products, mats, bom).collect()}
    assert avail[(2, "Kakaobohnen (Rohkakao)")].shortfall == 625.0 and not avail[(2, "Kakaobohnen (Rohkakao)")].sufficient
    verdict = {r.request_id: r for r in supply.material_verdict(requests, products, mats, bom).collect()}
    assert verdict[1].all_materials_sufficient and not verdict[2].all_materials_sufficient
    assert verdict[1].materials_missing == 0 and verdict[1].total_weight_kg == 30000.0


def test_line_capacity_example(spark):
    requests = frame(spark, "production_requests", [
        (1, "x", None, 200000, "chocolate", dt.date(2026, 4, 30)),
        (2, "x", None, 10, "wafer", dt.date(2026, 4, 30)),
    ])
    got = {r.request_id: r for r in planning.line_capacity(requests, lines_frame(spark)).collect()}
    assert got[1].rate == pytest.approx(3531.6) and got[1].days == 3 and got[1].running_lines == 2
    assert got[2].rate is None and got[2].days is None and got[2].running_lines == 0


def test_feasibility_gives_each_verdict_for_its_reason(spark):
    today, due = dt.date(2026, 3, 26), dt.date(2026, 4, 30)
    products = frame(spark, "products", [
        (7, "Osterhase Gold", "Saisonware", "SKU-7", True, "easter", 150.0, 180, 1.0, 2.0),
        (8, "Waffelbruch", "Unsorted", "SKU-8", False, None, 150.0, 180, 1.0, 2.0),
    ])
    # No carton is in stock, which only product 8 needs.
    mats = frame(spark, "raw_materials", [
        (1, "Kakaobohnen Ernte", "kg", 12500.0, 100.0, 10, 1, 1.0),
        (2, "Kristallzucker fein", "kg", 50000.0, 100.0, 5, 1, 1.0),
        (3, "Kakaobutter", "kg", 9000.0, 100.0, 5, 1, 1.0),
        (4, "Vollmilchpulver", "kg", 9000.0, 100.0, 5, 1, 1.0),
        (5, "Verpackungsfolie", "Rolle", 1000.0, 100.0, 5, 1, 1.0),
    ])
    lines = lines_frame(spark).union(frame(spark, "production_lines", [(6, "Waffel 1", "wafer", 1000, "running", 90.0)]))
    orders = frame(spark, "production_orders", [(1, 7, 4, 100, today, today + dt.timedelta(days=2), "planned", "high")])
    readings = frame(spark, "quality_metrics", [reading(1, 6, 0, 40.0, "critical", dt.datetime(2026, 3, 25))])
    requests = frame(spark, "production_requests", [
        (1, "osterhase", None, 1000, "chocolate", due),
        (2, "osterhase", 7, 250000, "chocolate", due),  # too few cocoa beans, ten days away
        (3, "osterhase", None, 1000, "packaging", due),  # an open order overlaps
        (4, "osterhase", 999, 1000, "wafer", due),  # unknown id, found by name; critical reading
        (5, "nothing", None, 1000, "chocolate", due),
        (6, "waffelbruch", None, 1000, "chocolate", due),
        (7, "osterhase", None, 1000, "gummy", due),  # the only line is in maintenance
        (8, "osterhase", None, 250000, "chocolate", dt.date(2026, 4, 7)),  # ready one day late
    ])
    rows = planning.production_feasibility(
        requests, products, mats, lines, orders, readings, supply.bom_frame(spark), today
    ).collect()
    got = {r.request_id: r for r in rows}
    assert len(rows) == 8
    assert [got[i].verdict for i in range(1, 9)] == ["GO"] + ["CONDITIONAL"] * 3 + ["NO-GO"] * 4
    assert got[2].short_materials == 1 and got[2].finish_date == dt.date(2026, 4, 8)
    assert got[3].conflicts == 1 and got[4].recent_criticals == 1 and got[4].product_id == 7
    assert got[5].product_id is None and got[5].materials_missing is None and got[6].materials_missing == 1
    assert got[7].days is None and got[8].finish_date == dt.date(2026, 4, 8)


def test_order_conflicts_equal_brute_force(spark):
    import random

    rnd = random.Random(11)
    as_of = dt.date(2026, 3, 26)
    orders = []
    for i in range(300):
        start = as_of + dt.timedelta(days=rnd.randint(-20, 40))
        end = start + dt.timedelta(days=rnd.randint(-2, 10))
        orders.append((i, 1, rnd.choice([1, 2, 4, 5]), 100, start, end, rnd.choice(["planned", "in_progress", "completed"]), "high"))
    requests = [(r, "x", None, 10, rnd.choice(["chocolate", "packaging"]), as_of + dt.timedelta(days=rnd.randint(-10, 45))) for r in range(80)]
    o = frame(spark, "production_orders", orders)
    q = frame(spark, "production_requests", requests)
    got = {(r.request_id, r.line_id): (r.conflicts, r.overlap_days) for r in planning.order_conflicts(q, lines_frame(spark), o, as_of).collect()}
    line_type = {1: "chocolate", 2: "chocolate", 4: "packaging", 5: "packaging"}
    for rid, _, _, _, lt, due in requests:
        for lid, t in line_type.items():
            if t != lt:
                continue
            hits = [(s, e) for _, _, l, _, s, e, st, _ in orders
                    if l == lid and st in ("planned", "in_progress") and e >= s and s <= due and e >= as_of]
            overlap = sum((min(e, due) - max(s, as_of)).days + 1 for s, e in hits)
            assert got[(rid, lid)] == (len(hits), overlap), (rid, lid)


def test_temperature_escalation_equals_brute_force(spark):
    import random

    rnd = random.Random(2)
    base = dt.datetime(2026, 3, 1, 5, 0, 0)
    rows = []
    for i in range(400):
        t = base + dt.timedelta(seconds=rnd.choice([0, 1, 1800, 3599, 3600]) + rnd.randint(0, 9000))
        rows.append((i, rnd.choice([1, 4]), t, rnd.choice([31.5, 33.5, 34.0, 36.6, 26.4, 20.0, 22.5, 25.1]), 45.0, 0.1, None, 0.1, "ok"))
    df = frame(spark, "quality_metrics", rows)
    got = {r.id: r for r in quality.temperature_escalation(df, lines_frame(spark), quality.targets_frame(spark)).collect()}
    target = {1: 31.5, 4: 20.0}
    from decimal import Decimal

    def act(line, temp):
        d = abs(Decimal(str(temp)) - Decimal(str(target[line])))
        return "STOP" if d > 5 else "PAUSE" if d > 2 else "OK"

    for i, line, t, temp, *_ in rows:
        n = sum(1 for j, l2, t2, temp2, *_ in rows
                if l2 == line and act(l2, temp2) != "OK" and t - dt.timedelta(seconds=3599) <= t2 <= t)
        assert got[i].action == act(line, temp) and got[i].deviations_last_hour == n, i


def test_search_fallback_takes_first_word_with_a_hit(spark):
    docs = frame(spark, "quality_documents", [
        (1, "Reinigungsplan Linie", "Text ohne Treffer", "SOP", dt.datetime(2026, 1, 1), None),
        (2, "Audit", "Metalldetektor Pruefung " + "x" * 3000, "Audit", dt.datetime(2026, 1, 1), None),
        (3, "Metalldetektor SOP", "kurz", "SOP", dt.datetime(2026, 1, 1), None),
    ])
    phrases = search.phrases_frame(spark, ["zzzz Metalldetektor Audit", "abc zzzz", "reinigung"])
    got = search.search_documents_fallback(docs, phrases).orderBy("query_id", "position").collect()
    q1 = [(r.doc_id, r.matched_word) for r in got if r.query_id == 1]
    assert q1 == [(2, "Metalldetektor"), (3, "Metalldetektor")]
    assert not [r for r in got if r.query_id == 2]
    q3 = [r for r in got if r.query_id == 3]
    assert [(r.doc_id, r.matched_word) for r in q3] == [(1, None)]
    assert all(len(r.content) <= 2000 for r in got)


def test_erp_order_number_and_codes(spark):
    products = frame(spark, "products", [(1, "P", "Schokolade", "SKU-1", False, None, 100.0, 90, 1.0, 2.0)])
    orders = frame(spark, "production_orders", [
        (1, 1, 1, 10, dt.date(2026, 3, 1), dt.date(2026, 3, 2), "in_progress", "high"),
        (2, 1, 1, 10, dt.date(2026, 3, 1), dt.date(2026, 3, 2), "on_hold", "high"),
    ])
    got = {r.Aufnr: r.Status for r in erp.erp_production_orders(orders, products, lines_frame(spark)).collect()}
    assert got == {"0001000001": "REL", "0001000002": "on_hold"}
    assert erp.erp_production_orders(orders, products, lines_frame(spark), "REL").count() == 1
    assert erp.erp_production_orders(orders, products, lines_frame(spark), "XXX").count() == 2


def test_lookup_cap_breaks_date_ties_by_id(spark):
    products = frame(spark, "products", [
        (1, "Osterhase", "Saisonware", "S1", True, "easter", 100.0, 90, 1.0, 2.0),
        (2, "Osterhase", "Saisonware", "S2", True, "easter", 100.0, 90, 1.0, 2.0),
    ])
    day = dt.date(2025, 4, 1)
    rows = [(i, 1 + i % 2, day, 1, 1.0, "retail", "Nord") for i in range(101)]
    rows.append((5, 2, day, 1, 1.0, "retail", "Nord"))  # a repeated delivery of sale 5
    s = frame(spark, "sales_history", rows)
    got = sales.sales_history_lookup(s, products, "oster", "2025-01-01", "2025-12-31").collect()
    assert sorted(r.id for r in got) == list(range(100))
    totals = sales.sales_history_totals(
        sales.sales_history_lookup(s, products, "oster", "2025-01-01", "2025-12-31")
    ).collect()[0]
    assert (totals.total_records_shown, totals.total_quantity, totals.total_revenue) == (100, 100, 100.0)
    none = sales.sales_history_totals(sales.sales_history_lookup(s, products, "zzzz", "2025-01-01", "2025-12-31")).collect()[0]
    assert (none.total_records_shown, none.total_quantity, none.total_revenue) == (0, 0, 0.0)


def test_yoy_growth_skips_a_missing_year(spark):
    products = frame(spark, "products", [(1, "Vollmilch Tafel", "Schokolade", "S1", False, None, 100.0, 90, 1.0, 2.0)])
    s = frame(spark, "sales_history", [
        (1, 1, dt.date(2022, 1, 5), 10, 10.0, "retail", "Nord"),
        (2, 1, dt.date(2024, 1, 5), 20, 20.0, "retail", "Nord"),
        (3, 1, dt.date(2025, 1, 5), 30, 30.0, "retail", "Nord"),
    ])
    got = {r.year: r for r in sales.yoy_growth(s, products, "vollmilch").collect()}
    assert got["2024"].prev_quantity is None and got["2025"].quantity_change_pct == 50.0
    with pytest.raises(ValueError):
        sales.seasonal_history(s, products, "Schokolade", "summer")
    assert sales.year_over_year(s, products, "vollmilch", 11, 2).count() == 0


def test_line_utilisation_spreads_orders_over_their_days(spark):
    as_of = dt.date(2026, 3, 26)
    orders = frame(spark, "production_orders", [
        # 4-day order half inside the period: 1000 units a day.
        (1, 1, 1, 4000, as_of - dt.timedelta(days=2), as_of + dt.timedelta(days=1), "planned", "high"),
        # Completed orders and orders ending before they start do not count.
        (2, 1, 1, 9999, as_of, as_of, "completed", "high"),
        (3, 1, 1, 9999, as_of, as_of - dt.timedelta(days=1), "planned", "high"),
        # One-day order on the second line, above its daily capacity.
        (4, 1, 2, 50000, as_of, as_of, "in_progress", "low"),
    ])
    got = {(r.line_id, r.day): r for r in planning.line_utilisation(
        orders, lines_frame(spark), as_of, as_of + dt.timedelta(days=2)).collect()}
    assert len(got) == 4 * 3  # four running lines, three days
    assert got[(1, as_of)].planned_units == 1000.0 and got[(1, as_of + dt.timedelta(days=2))].planned_units == 0.0
    assert got[(1, as_of)].capacity_units == 45360.0 and not got[(1, as_of)].over_booked
    assert got[(2, as_of)].over_booked and got[(2, as_of)].utilisation_pct == 126.91


def test_many_phrases_find_the_same_documents_as_a_scan(spark):
    dice = random.Random(4)
    words = ["Kakao", "kakaobutter", "Öl", "50%", "a_b", "c\\d", "Zucker", "x", "", "ﬁn", "🍫🍫🍫", "Straße"]
    docs = [(i, dice.choice([None, " ".join(dice.choices(words, k=3))]), " ".join(dice.choices(words, k=8)) if i % 9 else None, "SOP") for i in range(120)]
    phrases = ["kao", "KAKAO", "o b", "k%r", "a_b", "50%", "\\", "x", "", "ucker Zu", "zzz", "🍫🍫", "ö", "Öl", "kakaobutter Straße", "_____", None] * 2
    frame = spark.createDataFrame(docs, "id long, title string, content string, category string")
    found = search.search_documents(frame, search.phrases_frame(spark, phrases)).collect()

    def like(text, phrase):
        fold = lambda t: "".join(c.lower() if c.isascii() else c for c in t)
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in fold(phrase))
        return text is not None and re.search(pattern, fold(text), re.S) is not None

    expected = set()
    for n, phrase in enumerate(phrases, 1):
        hits = sorted((0 if like(t, phrase) else 1, i) for i, t, c, _ in docs if phrase is not None and (like(t, phrase) or like(c, phrase)))
        expected |= {(n, i, k) for k, (_, i) in enumerate(hits[:3], 1)}
    assert {(r.query_id, r.doc_id, r.position) for r in found} == expected and len(found) == len(expected)


def test_events_without_a_date_never_count(spark):
    events = spark.createDataFrame([("a", None, 100), ("a", dt.date(2026, 1, 2), 5)], "k string, day date, n long")
    asked = spark.createDataFrame([("a", dt.date(2026, 1, 1)), ("a", dt.date(2026, 1, 3))], "k string, at date")
    assert sorted(r.cum_n for r in totals_as_of(events, ["k"], "day", ["n"], asked, "at").collect()) == [0, 5]
