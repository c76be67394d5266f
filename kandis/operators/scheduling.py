"""A line and dates of its own for every production request.

Requests are placed one after the other, each into the first gap that is long enough on any
fitting line, so a line type's requests depend on each other and are placed by one task.  That
task reads them in order and holds only the lines' calendars, whose size is bounded by days.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.functions.numbers import exact
from kandis.operators import supply
from kandis.operators.planning import open_orders, running_lines

_EPOCH = dt.date(1970, 1, 1)


class Calendar:
    """A line's busy days, as runs of days that neither touch nor overlap."""

    def __init__(self) -> None:
        self._first: list[int] = []
        self._last: list[int] = []

    def gap(self, earliest: int, days: int) -> int:
        """The first day, from ``earliest`` on, of ``days`` free days in a row."""
        k = bisect_left(self._last, earliest)
        while k < len(self._first) and self._first[k] < earliest + days:
            earliest = self._last[k] + 1
            k += 1
        return earliest

    def block(self, first: int, last: int) -> None:
        a, b = bisect_left(self._last, first - 1), bisect_right(self._first, last + 1)
        if a < b:
            first, last = min(first, self._first[a]), max(last, self._last[b - 1])
        self._first[a:b], self._last[a:b] = [first], [last]


def _place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place requests that follow their type's lines and orders in the input."""
    kind_of_line, speeds, calendars = None, {}, {}
    for batch in batches:
        placed = []
        for row in batch.itertuples(index=False):
            if row.line_type != kind_of_line:
                kind_of_line, speeds, calendars = row.line_type, {}, {}
            if row.kind == 0:
                speeds[row.id], calendars[row.id] = row.amount, Calendar()
            elif row.kind == 1:
                calendars[row.id].block(row.first, row.last)
            elif speeds:
                options = []
                for line, speed in speeds.items():
                    days = -(-row.amount // speed)
                    first = calendars[line].gap(row.first, days)
                    options.append((first + days - 1, line, first))
                last, line, first = min(options)
                calendars[line].block(first, last)
                placed.append((row.id, line, first, last))
        yield pd.DataFrame(placed, columns=["request_id", "line_id", "first", "last"])


def line_schedule(
    requests: DataFrame, products: DataFrame, materials: DataFrame, lines: DataFrame, orders: DataFrame, bom: DataFrame,
    as_of: dt.date, hours_per_day: int = 24,
) -> DataFrame:
    """Per request the running line of its type, and the dates, on which it is made.

    By due date, then id, each request takes the unbroken free days that end first, not before
    its short materials can arrive; of lines that end alike, the lowest.  Open orders keep
    their days.  ``late_days`` counts from the due date.  Requests without a product, a line
    with capacity or a positive quantity have no place.
    """
    day = lambda c: F.datediff(c, F.lit(_EPOCH)).cast("long")
    none = F.lit(0).cast("long")
    # Whole numbers in common small units, so that a request which just fills a day takes no other.
    speed = (exact("capacity_per_hour") * exact("efficiency_pct") * 1_000_000 * hours_per_day).cast("long")
    usable = running_lines(lines).withColumn("speed", speed).where("speed > 0")
    rate = usable.select("line_type", F.lit(0).alias("kind"), none.alias("due"), F.col("line_id").alias("id"), F.col("speed").alias("amount"), none.alias("first"), none.alias("last"))
    blocked = (
        open_orders(orders).where("end_date >= start_date").groupBy("line_id", "start_date").agg(F.max("end_date").alias("end_date"))
        .join(usable.select("line_id", "line_type"), "line_id")
        .select("line_type", F.lit(1).alias("kind"), none.alias("due"), F.col("line_id").alias("id"), none.alias("amount"), day("start_date").alias("first"), day("end_date").alias("last"))
    )
    judged = supply.with_material_figures(supply.match_products(requests, products), materials, bom)
    asked = judged.where("product_id is not null and quantity > 0").select(
        "line_type", F.lit(2).alias("kind"), day("due_date").alias("due"), F.col("request_id").alias("id"),
        (F.col("quantity") * 100_000_000).cast("long").alias("amount"),
        (day(F.lit(as_of)) + F.coalesce("short_lead_days", F.lit(0))).alias("first"), none.alias("last"),
    )
    placed = (
        rate.unionByName(blocked).unionByName(asked).repartition("line_type").sortWithinPartitions("line_type", "kind", "due", "id")
        .mapInPandas(_place, "request_id long, line_id long, first long, last long")
    )
    date = lambda c: F.date_add(F.lit(_EPOCH), F.col(c).cast("int"))
    return requests.select("request_id", "due_date").join(placed, "request_id", "left").select(
        "request_id", "line_id", date("first").alias("start_date"), date("last").alias("end_date"),
        F.greatest(F.datediff(date("last"), "due_date"), F.when(F.col("line_id").isNotNull(), 0)).alias("late_days"),
    ).withColumn("late_days", F.when(F.col("line_id").isNotNull(), F.col("late_days")))
