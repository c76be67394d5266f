"""Sensor readings traced to incidents on a line and to the batches made during them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.asof import totals_as_of
from kandis.functions.numbers import exact

MADE_STATES = ["in_progress", "completed"]


def _count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def batch_release(orders: DataFrame, readings: DataFrame, products: DataFrame) -> DataFrame:
    """Per batch made or in the making: its line's readings from start to end date, a
    decision (accept, review, quarantine) and the scrap to expect.

    Readings are summed per line and day first; a batch takes the difference of two running
    totals, so no reading is paired with an order.  Without readings there is no decision.
    """
    daily = readings.groupBy("line_id", F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("n"), _count_status("warning").alias("w"), _count_status("critical").alias("c"),
        F.sum(exact("defect_rate_pct")).alias("d"), F.count("defect_rate_pct").alias("m"),
    )
    sums = ["n", "w", "c", "d", "m"]
    made = orders.where(F.col("status").isin(MADE_STATES)).select(
        F.col("id").alias("order_id"), "line_id", "product_id", "quantity", "end_date", F.date_sub("start_date", 1).alias("day_before"),
        (F.col("end_date") >= F.col("start_date")).alias("ran"),
    )
    until = totals_as_of(daily, ["line_id"], "day", sums, made, "end_date", "to_")
    both = totals_as_of(daily, ["line_id"], "day", sums, until, "day_before", "from_")
    n, w, c, d, m = (F.when(F.col("ran"), F.col(f"to_{x}") - F.col(f"from_{x}")).otherwise(0) for x in sums)
    cost = products.select(F.col("id").alias("product_id"), "unit_cost")
    decision = F.when(F.col("criticals") > 0, "quarantine").when(F.col("warnings") > 0, "review").when(F.col("readings") > 0, "accept")
    return (
        both.withColumns({
            "readings": n.cast("long"), "warnings": w.cast("long"), "criticals": c.cast("long"),
            "mean_defect_pct": F.try_divide(d.cast("double"), m.cast("double")),
        })
        .withColumn("expected_scrap", F.col("quantity") * F.col("mean_defect_pct") / 100)
        .join(cost, "product_id", "left")
        .select(
            "order_id", "readings", "warnings", "criticals", decision.alias("decision"), "mean_defect_pct", "expected_scrap",
            (F.col("expected_scrap") * F.col("unit_cost")).alias("scrap_cost"),
        )
    )


def _incidents(flagged: DataFrame, gap_minutes: int) -> DataFrame:
    """Flagged readings of a line, joined while each follows the last within the gap.

    Readings within one stretch of clock time as long as the gap always belong together, so
    they are summed before any window looks at the line's history.
    """
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    minute = F.datediff(F.to_date("timestamp"), F.lit("1970-01-01")) * 1440 + F.hour("timestamp") * 60 + F.minute("timestamp")
    parts = flagged.groupBy("line_id", F.floor(minute / gap_minutes).alias("_part")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        _count_status("warning").alias("warnings"), _count_status("critical").alias("criticals"),
        F.max(exact("temperature_c")).alias("_max"), F.min(exact("temperature_c")).alias("_min"),
    )
    along = Window.partitionBy("line_id").orderBy("_part")
    begins = F.coalesce(F.col("started_at") > F.lag("ended_at").over(along) + gap, F.lit(True))
    numbered = parts.withColumn("_begins", begins.cast("int")).withColumn("_incident", F.sum("_begins").over(along))
    return numbered.groupBy("line_id", "_incident").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("warnings").alias("warnings"), F.sum("criticals").alias("criticals"),
        F.max("_max").alias("_max"), F.min("_min").alias("_min"),
    ).drop("_incident")


def _with_affected_orders(incidents: DataFrame, orders: DataFrame) -> DataFrame:
    """Adds how many orders were on the line between the incident's first and last day."""
    made = orders.where(F.col("status").isin(MADE_STATES)).select("line_id", "start_date", "end_date")
    events = made.where("end_date >= start_date").select("line_id", F.inline(F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("begun"), F.lit(0).alias("over")),
        F.struct(F.col("end_date").alias("day"), F.lit(0).alias("begun"), F.lit(1).alias("over")),
    )))
    dated = incidents.withColumns({
        "_first": F.to_date("started_at"), "_last": F.to_date("ended_at"), "_before": F.date_sub(F.to_date("started_at"), 1),
    })
    begun = totals_as_of(events, ["line_id"], "day", ["begun"], dated, "_last")
    both = totals_as_of(events, ["line_id"], "day", ["over"], begun, "_before")
    # An order that ends before it starts counts if both days lie within the incident.
    reversed_ = made.where("end_date < start_date").select("line_id", F.col("end_date").alias("_day"), "start_date")
    inside = (
        dated.where("_last > _first").select("line_id", "started_at", "_last", F.explode(F.sequence("_first", "_last")).alias("_day"))
        .join(reversed_, ["line_id", "_day"]).where("start_date <= _last")
        .groupBy("line_id", "started_at").agg(F.count("*").alias("_inside"))
    )
    return both.join(inside, ["line_id", "started_at"], "left").withColumn(
        "affected_orders", (F.col("cum_begun") - F.col("cum_over") + F.coalesce("_inside", F.lit(0))).cast("long")
    )


def quality_incidents(
    readings: DataFrame, lines: DataFrame, orders: DataFrame, targets: DataFrame, gap_minutes: int = 60,
    pause: float = 2.0, stop: float = 5.0,
) -> DataFrame:
    """Incidents of warning and critical readings per line, with what they call for.

    An incident goes on as long as the next flagged reading comes at most ``gap_minutes``
    after the last.  Its largest temperature deviation decides on STOP, PAUSE or OK; lines
    without a target have neither.
    """
    flagged = readings.where(F.col("status").isin("warning", "critical"))
    target = lines.select(F.col("id").alias("line_id"), F.col("type").alias("line_type")).join(F.broadcast(targets), "line_type").drop("line_type")
    found = _with_affected_orders(_incidents(flagged, gap_minutes), orders).join(target, "line_id", "left")
    off = F.greatest(F.abs(F.col("_max") - exact("target_c")), F.abs(F.col("_min") - exact("target_c")))
    action = F.when(off > F.lit(Decimal(str(stop))), "STOP").when(off > F.lit(Decimal(str(pause))), "PAUSE").otherwise("OK")
    return found.select(
        "line_id", "started_at", "ended_at", "warnings", "criticals", off.cast("double").alias("max_deviation"),
        F.when(F.col("target_c").isNotNull(), action).alias("action"), "affected_orders",
    )
