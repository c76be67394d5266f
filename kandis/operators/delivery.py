"""Delivery dates when all production requests are accepted and share lines and stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.functions.numbers import exact
from kandis.functions.ordering import running_totals
from kandis.operators import supply
from kandis.operators.planning import open_orders, running_lines, with_capacity
from kandis.storage import materialize


def delivery_plan(
    requests: DataFrame, products: DataFrame, materials: DataFrame, lines: DataFrame, orders: DataFrame, bom: DataFrame,
    as_of: dt.date, hours_per_day: int = 24,
) -> DataFrame:
    """Per request: when its line and its materials are ready, and how late it is delivered.

    Requests queue by due date, then id.  Each reserves line time after the open orders on
    running lines of its type and all earlier requests, and takes its materials from what
    earlier ones leave.  A material that runs short arrives after its lead time, and only
    then does production start.  Requests without a product, a running line, a positive
    quantity or a stock row for every material are not planned and reserve nothing.
    """
    judged = supply.with_material_figures(supply.match_products(requests, products), materials, bom)
    ready = materialize(requests.sparkSession, (
        with_capacity(judged, lines, hours_per_day)
        .where("product_id is not null and _rate > 0 and quantity > 0 and materials_missing = 0")
        .select("request_id", "line_type", "due_date", "category", "quantity", "_weight_exact", "_rate", "days")
    ))
    booked = (
        open_orders(orders).join(running_lines(lines).select("line_id", "line_type"), "line_id")
        .groupBy("line_type").agg(F.sum("quantity").alias("booked"))
    )
    queued = running_totals(ready, ["line_type"], "due_date", "request_id", "quantity", "queued").join(booked, "line_type", "left")
    units, daily = exact(F.coalesce("booked", F.lit(0)) + F.col("queued")), F.col("_rate") * hours_per_day
    rest = units % daily  # whole days are counted apart, since a rounded quotient may lose a day
    line_days = ((units - rest) / daily + F.when(rest > 0, 1).otherwise(0)).cast("int")
    on_line = queued.select("request_id", "due_date", "days", F.date_add(F.lit(as_of), line_days).alias("line_date"))

    stock = supply.resolve_stock_rows(bom, materials).select("material", "material_id", "current_stock", "lead_time_days")
    needs = materialize(requests.sparkSession, (
        supply.expand_bom(ready, bom).join(F.broadcast(stock), "material")
        .groupBy("request_id", "due_date", "material_id", "current_stock", "lead_time_days").agg(F.sum("_need").alias("need"))
    ))
    short = (
        running_totals(needs, ["material_id"], "due_date", "request_id", "need", "needed")
        .where(F.col("needed") > exact("current_stock"))
        .groupBy("request_id").agg(F.count("*").cast("int").alias("short"), F.max("lead_time_days").alias("lead"))
    )
    material_date = F.date_add(F.lit(as_of), (F.col("lead") + F.col("days")).cast("int"))
    planned = on_line.join(short, "request_id", "left").select(
        "request_id", "line_date", F.coalesce("short", F.lit(0)).alias("short_materials"), material_date.alias("material_date"),
        F.greatest("line_date", material_date).alias("delivery_date"), "due_date",
    ).withColumn("late_days", F.greatest(F.datediff("delivery_date", "due_date"), F.lit(0))).drop("due_date")
    return requests.select("request_id").join(planned, "request_id", "left")
