"""Production planning: committed demand, order conflicts, material run-out dates,
line capacity and the GO / CONDITIONAL / NO-GO feasibility verdict per request.

Requests and orders both grow with the business, so nothing here pairs every
request with every order: overlaps and committed units are prefix sums over the
date axis (see :mod:`kandis.functions.asof`), looked up by equi-joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.asof import totals_as_of
from kandis.functions.numbers import exact
from kandis.functions.times import ntz
from kandis.operators import supply

OPEN_STATES = ["planned", "in_progress"]
_EPOCH = dt.date(1970, 1, 1)


def _as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def _day_number(col: Column) -> Column:
    return F.datediff(col, F.lit(_EPOCH))


def open_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status").isin(OPEN_STATES))


def open_commitments(
    orders: DataFrame, products: DataFrame, due_date: str | dt.date, season: str | None = None
) -> DataFrame:
    """Open orders per product starting on or before ``due_date`` (optionally one season)."""
    o = open_orders(orders).where(F.col("start_date") <= F.lit(_as_date(due_date)))
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "season")
    if season is not None:
        p = p.where(F.col("season") == F.lit(season))
    per = o.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum("quantity").alias("open_units")
    )
    return per.join(p, "product_id", "inner").select(
        "product_id", "product_name", "season", "open_orders", "open_units"
    )


def running_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("status") == "running").select(
        F.col("id").alias("line_id"), F.col("type").alias("line_type"), F.col("name").alias("line_name"),
        "capacity_per_hour", "efficiency_pct",
    )


def _overlap_events(orders: DataFrame, as_of: dt.date, key: str) -> DataFrame:
    """Date events of open orders (end >= start, end >= as_of), keyed by ``key``.

    n0 counts orders by start day; n1 and sa count them (and sum their first counted
    day) from max(start, as_of); n2 and se count them (and sum their end day) from
    the day after they end.
    """
    o = open_orders(orders).where(
        (F.col("end_date") >= F.col("start_date")) & (F.col("end_date") >= F.lit(as_of))
    )
    first = F.greatest(F.col("start_date"), F.lit(as_of))
    ev = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("n0"), F.lit(0).alias("n1"),
                 F.lit(0).alias("sa"), F.lit(0).alias("n2"), F.lit(0).alias("se")),
        F.struct(first.alias("day"), F.lit(0).alias("n0"), F.lit(1).alias("n1"),
                 _day_number(first).alias("sa"), F.lit(0).alias("n2"), F.lit(0).alias("se")),
        F.struct(F.date_add(F.col("end_date"), 1).alias("day"), F.lit(0).alias("n0"), F.lit(0).alias("n1"),
                 F.lit(0).alias("sa"), F.lit(1).alias("n2"), _day_number(F.col("end_date")).alias("se")),
    )
    return o.select(key, F.inline(ev)).select(
        key, "day", *[F.col(c).cast("long").alias(c) for c in ("n0", "n1", "sa", "n2", "se")]
    )


def _overlaps(queries: DataFrame, events: DataFrame, key: str, day_col: str, as_of: dt.date) -> DataFrame:
    """Adds conflicts and overlap_days for the period [as_of, day_col] per query row."""
    t = totals_as_of(events, [key], "day", ["n0", "n1", "sa", "n2", "se"], queries, day_col)
    d = _day_number(F.col(day_col))
    a = _day_number(F.lit(as_of))
    late = F.col(day_col) >= F.lit(as_of)
    conflicts = F.when(late, F.col("cum_n1")).otherwise(F.col("cum_n0"))
    overlap = F.when(
        late, (d + 1) * F.col("cum_n1") - F.col("cum_sa") - d * F.col("cum_n2") + F.col("cum_se")
    ).otherwise(F.col("cum_n0") * (d - a + 1))
    return t.withColumn("conflicts", conflicts.cast("long")).withColumn(
        "overlap_days", overlap.cast("long")
    ).drop("cum_n0", "cum_n1", "cum_sa", "cum_n2", "cum_se")


def order_conflicts(
    requests: DataFrame, lines: DataFrame, orders: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """Per request and running line of its type: open orders overlapping [as_of, due_date].

    ``overlap_days`` sums least(end, due) - greatest(start, as_of) + 1 over them, so
    a request due before ``as_of`` gets a negative or zero sum.
    """
    day = _as_date(as_of)
    rl = running_lines(lines).select("line_id", "line_type")
    pairs = requests.select("request_id", "line_type", "due_date").join(rl, "line_type", "inner")
    ev = _overlap_events(orders, day, "line_id")
    return _overlaps(pairs, ev, "line_id", "due_date", day).select(
        "request_id", "line_id", "conflicts", "overlap_days"
    )


def line_capacity(requests: DataFrame, lines: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per request: effective hourly rate of running lines of its type and days needed."""
    return with_capacity(requests, lines, hours_per_day).select(
        "request_id", "line_type", "running_lines", F.col("_rate").cast("double").alias("rate"), "days"
    )


def with_capacity(requests: DataFrame, lines: DataFrame, hours_per_day: int) -> DataFrame:
    rate = running_lines(lines).groupBy("line_type").agg(
        F.count(F.lit(1)).alias("running_lines"),
        F.sum(exact("capacity_per_hour") * exact("efficiency_pct") / 100).alias("_rate"),
    )
    days = F.ceil(F.try_divide(exact("quantity"), F.col("_rate") * hours_per_day)).cast("long")
    return requests.join(rate, "line_type", "left").withColumn("days", days).withColumn(
        "running_lines", F.coalesce("running_lines", F.lit(0))
    )


def material_needs_per_day(orders: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame) -> DataFrame:
    """What open orders need of each raw material (``_day_need``) on the days on which they start."""
    known = products.select(F.col("id").alias("product_id"), "category", "unit_weight_g")
    # Needs are proportional to weight and units, so orders are summed before the BOM expands them.
    started = (
        open_orders(orders).join(known, "product_id")
        .select("category", "start_date", "quantity", supply.product_weight("unit_weight_g").alias("_weight_exact"))
        .groupBy("category", "start_date")
        .agg(F.sum("quantity").alias("quantity"), F.sum("_weight_exact").alias("_weight_exact"))
    )
    expanded = supply.expand_bom(started, bom)
    stock = supply.resolve_stock_rows(bom, materials)
    need = expanded.join(F.broadcast(stock), "material", "inner")
    return need.groupBy("material_id", "start_date").agg(F.sum("_need").alias("_day_need"))


def order_material_plan(
    orders: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame
) -> DataFrame:
    """Per material needed by open orders: total need, run-out date and latest order day.

    Each open order of an existing product is expanded through the BOM; its need
    falls on its start date.  The run-out date is the first day on which stock minus
    the running need turns negative; the order-by date is that day minus the
    material's lead time.
    """
    daily = material_needs_per_day(orders, products, materials, bom)
    w = Window.partitionBy("material_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, 0)
    info = materials.select(
        F.col("id").alias("material_id"), "name", "current_stock", "lead_time_days"
    )
    run = daily.withColumn("_cum", F.sum("_day_need").over(w)).join(info, "material_id", "inner")
    short = exact("current_stock") - F.col("_cum") < 0
    plan = run.groupBy("material_id", "name", "current_stock", "lead_time_days").agg(
        F.sum("_day_need").alias("_total"),
        F.min(F.when(short, F.col("start_date"))).alias("stockout_date"),
    )
    return plan.select(
        "material_id",
        "name",
        F.col("_total").cast("double").alias("total_need"),
        "current_stock",
        "stockout_date",
        F.date_sub("stockout_date", F.col("lead_time_days")).alias("order_by_date"),
    )


def production_feasibility(
    requests: DataFrame,
    products: DataFrame,
    materials: DataFrame,
    lines: DataFrame,
    orders: DataFrame,
    readings: DataFrame,
    bom: DataFrame,
    as_of: str | dt.date,
    critical_days: int = 3,
    hours_per_day: int = 24,
) -> DataFrame:
    """GO, CONDITIONAL or NO-GO per production request.

    Supply: the resolved product's BOM against stock; the finish date is ``as_of``
    plus the longest lead time among short materials plus the days the running
    lines of the request's type need.  Conflicts are open orders on those lines
    overlapping [as_of, finish date]; criticals are their critical readings since
    midnight ``critical_days`` before ``as_of``.  Committed units (open orders of the
    product starting by the due date) are reported only.
    """
    day = _as_date(as_of)
    judged = supply.with_material_figures(supply.match_products(requests, products), materials, bom)
    known = F.col("product_id").isNotNull()
    lead = F.coalesce("short_lead_days", F.lit(0))
    base = with_capacity(judged, lines, hours_per_day).select(
        "request_id", "line_type", "due_date", "product_id", "running_lines", "days",
        F.when(known, F.col("short_materials")).alias("short_materials"),
        F.when(known, F.col("materials_missing")).alias("materials_missing"),
        F.when(known, F.date_add(F.lit(day), (lead + F.col("days")).cast("int"))).alias("finish_date"),
    )

    by_type = _overlap_events(
        orders.join(running_lines(lines).select("line_id", "line_type"), "line_id", "inner"), day, "line_type"
    )
    with_conf = _overlaps(
        base.select("request_id", "line_type", "finish_date").where(F.col("finish_date").isNotNull()),
        by_type, "line_type", "finish_date", day,
    ).select("request_id", "conflicts")

    since = dt.datetime.combine(day - dt.timedelta(days=critical_days), dt.time())
    crit = (
        readings.where((F.col("status") == "critical") & (F.col("timestamp") >= ntz(since)))
        .join(running_lines(lines).select("line_id", "line_type"), "line_id", "inner")
        .groupBy("line_type")
        .agg(F.count(F.lit(1)).alias("_crit"))
    )

    commit_events = open_orders(orders).join(
        products.select(F.col("id").alias("product_id")), "product_id", "left_semi"
    ).select("product_id", "start_date", F.col("quantity").alias("units"))
    committed = totals_as_of(
        commit_events, ["product_id"], "start_date", ["units"],
        base.select("request_id", "product_id", "due_date").where(F.col("product_id").isNotNull()),
        "due_date",
    ).select("request_id", F.col("cum_units").cast("long").alias("_committed"))

    j = base.join(with_conf, "request_id", "left").join(crit, "line_type", "left").join(
        committed, "request_id", "left"
    )
    no_lines = F.coalesce("running_lines", F.lit(0)) == 0
    conflicts = F.when(no_lines, F.lit(0)).otherwise(F.col("conflicts")).cast("long")
    criticals = F.coalesce("_crit", F.lit(0)).cast("long")
    nogo = (
        ~known | (F.col("materials_missing") > 0) | no_lines | (F.col("finish_date") > F.col("due_date"))
    )
    conditional = (F.col("short_materials") > 0) | (conflicts > 0) | (criticals > 0)
    verdict = F.when(nogo, "NO-GO").when(conditional, "CONDITIONAL").otherwise("GO")
    return j.select(
        "request_id",
        "product_id",
        verdict.alias("verdict"),
        "finish_date",
        "days",
        "short_materials",
        "materials_missing",
        conflicts.alias("conflicts"),
        criticals.alias("recent_criticals"),
        F.when(known, F.coalesce("_committed", F.lit(0))).cast("long").alias("committed_units"),
    )


def line_utilisation(
    orders: DataFrame, lines: DataFrame, start: str | dt.date, end: str | dt.date, hours_per_day: int = 24
) -> DataFrame:
    """Planned load against capacity per running line and day in [start, end].

    Each open order (end on or after start) spreads its quantity evenly over its
    days; a line's capacity is capacity_per_hour x efficiency x ``hours_per_day``.
    Every running line gets a row for every day of the period, booked or not.
    Orders are expanded only over the days inside the period, so the work grows
    with the orders and the period, not with the orders' full length.
    """
    first, last = _as_date(start), _as_date(end)
    rl = running_lines(lines)
    o = open_orders(orders).where(
        (F.col("end_date") >= F.col("start_date"))
        & (F.col("end_date") >= F.lit(first))
        & (F.col("start_date") <= F.lit(last))
    )
    share = exact("quantity") / (F.datediff("end_date", "start_date") + 1)
    days = o.select(
        "line_id",
        F.explode(
            F.sequence(F.greatest(F.col("start_date"), F.lit(first)), F.least(F.col("end_date"), F.lit(last)))
        ).alias("day"),
        share.alias("_share"),
    )
    load = days.groupBy("line_id", "day").agg(F.sum("_share").alias("_planned"))
    grid = rl.select(
        "line_id", "line_name", (exact("capacity_per_hour") * exact("efficiency_pct") / 100 * hours_per_day).alias("_cap"),
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"),
    )
    j = grid.join(load, ["line_id", "day"], "left").withColumn("_planned", F.coalesce("_planned", F.lit(0)))
    return j.select(
        "line_id",
        "line_name",
        "day",
        F.round("_planned", 2).cast("double").alias("planned_units"),
        F.round("_cap", 1).cast("double").alias("capacity_units"),
        F.round(F.try_divide(F.col("_planned") * 100, F.col("_cap")), 2).cast("double").alias("utilisation_pct"),
        (F.col("_planned") > F.col("_cap")).alias("over_booked"),
    )


def reorder_plan(
    plan: DataFrame, materials: DataFrame, suppliers: DataFrame, as_of: str | dt.date, soon_days: int = 7
) -> DataFrame:
    """Purchase plan per material needed by open orders.

    ``plan`` is :func:`order_material_plan`'s output.  The order quantity is what
    open orders and the reorder point need beyond current stock, or nothing; the
    urgency compares the latest order day with ``as_of``: overdue, due within
    ``soon_days``, planned, or none when stock never runs out.
    """
    day = _as_date(as_of)
    m = materials.select(F.col("id").alias("material_id"), "unit", "reorder_point", "unit_cost", "supplier_id")
    s = suppliers.select(
        F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "reliability_score"
    )
    j = plan.join(m, "material_id", "inner").join(s, "supplier_id", "left")
    qty = F.greatest(exact("total_need") + exact("reorder_point") - exact("current_stock"), F.lit(0))
    urgency = (
        F.when(F.col("order_by_date").isNull(), "none")
        .when(F.col("order_by_date") < F.lit(day), "overdue")
        .when(F.col("order_by_date") <= F.lit(day + dt.timedelta(days=soon_days)), "due")
        .otherwise("planned")
    )
    return j.select(
        "material_id",
        "name",
        "unit",
        F.round(qty, 1).cast("double").alias("order_quantity"),
        F.round(qty * exact("unit_cost"), 2).cast("double").alias("estimated_cost"),
        "stockout_date",
        "order_by_date",
        urgency.alias("urgency"),
        "supplier_name",
        "reliability_score",
    )


def supplier_risk(plan: DataFrame, materials: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Suppliers ranked by the open-order need that depends on them.

    Per supplier: materials supplied, their stock value, the value of the need of
    open orders for them (from :func:`order_material_plan`), how many of them run out,
    and a risk score = need value x (1 - reliability).  Suppliers are a fixed-size
    dimension, so one window ranks them.
    """
    need = plan.select("material_id", "total_need", "stockout_date")
    m = materials.select(F.col("id").alias("material_id"), "supplier_id", "current_stock", "unit_cost")
    j = m.join(need, "material_id", "left")
    per = j.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("materials"),
        F.sum(F.round(exact("current_stock") * exact("unit_cost"), 2)).alias("_stock_value"),
        F.sum(exact("total_need") * exact("unit_cost")).alias("_need_value"),
        F.count("stockout_date").alias("running_out"),
    )
    s = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"), "reliability_score")
    r = per.join(s, "supplier_id", "inner")
    need_value = F.coalesce(F.col("_need_value"), F.lit(0))
    risk = F.round(need_value * (F.lit(1) - exact("reliability_score")), 2)
    scored = r.withColumn("risk_score", risk.cast("double"))
    ranked = scored.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("risk_score"), F.asc("supplier_id")))
    )
    return ranked.select(
        "supplier_id",
        "position",
        "supplier_name",
        "reliability_score",
        "materials",
        F.col("_stock_value").cast("double").alias("stock_value"),
        F.round(need_value, 2).cast("double").alias("open_need_value"),
        "running_out",
        "risk_score",
    )


def line_downtime_impact(
    orders: DataFrame, lines: DataFrame, as_of: str | dt.date, hours_per_day: int = 24
) -> DataFrame:
    """Per line that is not running: the open orders still waiting on it and whether
    running lines of the same type could absorb them.

    Waiting orders are open (planned or in progress) and end on or after ``as_of``.
    ``days_to_absorb`` is the waiting units over the combined effective daily rate of
    the running lines of that type, rounded up; null when there is none.
    """
    day = _as_date(as_of)
    down = lines.where(F.col("status") != "running").select(
        F.col("id").alias("line_id"), F.col("name").alias("line_name"), "type", "status"
    )
    waiting = open_orders(orders).where(F.col("end_date") >= F.lit(day)).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("open_orders"), F.sum("quantity").alias("open_units")
    )
    spare = running_lines(lines).groupBy(F.col("line_type").alias("type")).agg(
        F.count(F.lit(1)).alias("alternative_lines"),
        F.sum(exact("capacity_per_hour") * exact("efficiency_pct") / 100).alias("_rate"),
    )
    j = down.join(waiting, "line_id", "left").join(spare, "type", "left")
    units = F.coalesce(F.col("open_units"), F.lit(0))
    days = F.ceil(F.try_divide(exact(units), F.col("_rate") * hours_per_day)).cast("long")
    return j.select(
        "line_id",
        "line_name",
        "type",
        "status",
        F.coalesce(F.col("open_orders"), F.lit(0)).alias("open_orders"),
        units.cast("long").alias("open_units"),
        F.coalesce(F.col("alternative_lines"), F.lit(0)).alias("alternative_lines"),
        F.col("_rate").cast("double").alias("alternative_rate"),
        days.alias("days_to_absorb"),
    )
