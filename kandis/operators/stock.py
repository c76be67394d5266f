"""Raw-material stock from day to day, with purchases on their way."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.functions.numbers import exact
from kandis.operators.planning import material_needs_per_day


def stock_days(
    stock: Decimal, reorder_point: Decimal, lead_days: int, needs: dict[dt.date, Decimal], first: dt.date, last: dt.date, factor: Decimal
) -> Iterator[tuple]:
    """Day, received, needed, stock, ordered and arrival for every day of one material."""
    coming: dict[dt.date, Decimal] = {}
    for day in (first + dt.timedelta(i) for i in range((last - first).days + 1)):
        received, needed = coming.pop(day, Decimal(0)), needs.get(day, Decimal(0))
        stock += received - needed
        short = factor * reorder_point - stock - sum(coming.values())
        ordered, arrival = Decimal(0), None
        if reorder_point > 0 and short >= 0:
            ordered = (short // reorder_point + 1) * reorder_point
            arrival = day + dt.timedelta(max(1, lead_days))
            coming[arrival] = coming.get(arrival, Decimal(0)) + ordered
        yield day, received, needed, stock, ordered, arrival


def stock_simulation(
    orders: DataFrame, products: DataFrame, materials: DataFrame, bom: DataFrame, first: dt.date, last: dt.date, factor: float = 1.5
) -> DataFrame:
    """Each raw material's stock on each day from ``first`` to ``last``.

    A day's purchases arrive, then open orders that start take what they need, even below
    zero.  When stock and purchases under way are down to ``factor`` times the reorder point,
    the fewest whole reorder points that lift them above it are ordered, and arrive after the
    lead time.  ``arrival`` is their day.  Each material is simulated by itself; its needs are
    summed per day before, so their number is bounded by the days.
    """
    daily = material_needs_per_day(orders, products, materials, bom).where(F.col("start_date").between(first, last))
    needs = daily.groupBy("material_id").agg(F.collect_list(F.struct("start_date", "_day_need")).alias("needs"))
    each = materials.select(
        F.col("id").alias("material_id"), exact("current_stock").alias("stock"), exact("reorder_point").alias("reorder_point"), "lead_time_days"
    ).join(needs, "material_id", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for m in batch.itertuples(index=False):
                own = {x["start_date"]: x["_day_need"] for x in (m.needs if m.needs is not None else ())}
                days = list(stock_days(m.stock, m.reorder_point, int(m.lead_time_days), own, first, last, Decimal(str(factor))))
                out = pd.DataFrame(days, columns=["day", "received", "needed", "stock", "ordered", "arrival"])
                out.insert(0, "material_id", m.material_id)
                amounts = ["received", "needed", "stock", "ordered"]
                yield out.astype(dict.fromkeys(amounts, float)).assign(stocked_out=out["stock"] < 0)

    return each.mapInPandas(
        run, "material_id long, day date, received double, needed double, stock double, ordered double, arrival date, stocked_out boolean"
    )


def purchases(simulated: DataFrame) -> DataFrame:
    """Every purchase of a simulation, with the days on which it is ordered and arrives."""
    return simulated.where("ordered > 0").select("material_id", F.col("day").alias("order_day"), F.col("arrival").alias("arrival_day"), F.col("ordered").alias("quantity"))
