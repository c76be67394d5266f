"""What drove a change in revenue: price, volume, product mix, or the range of products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up
from kandis.functions.text import tidy_label
from kandis.operators.sales import unique_sales


def revenue_bridge(sales: DataFrame, year: int) -> DataFrame:
    """Revenue of ``year`` and of the year before per channel and region, and why it changed.

    Among products sold in both years, ``price_effect`` is what this year's quantities earn
    more than at last year's prices, ``volume_effect`` what selling more or less of an average
    product brings, and ``mix_effect`` what a shift between dear and cheap products does.  The
    ``range_effect`` comes from the other products.  The four add up to the change, before each
    is rounded.  Spellings of a channel or region that differ in case, white space or Unicode
    form are one.
    """
    dated = sales.where(f"date >= date'{year - 1}-01-01' and date <= date'{year}-12-31'").select(
        "id", "product_id", "date", "quantity", "revenue", "channel", "region"
    )
    now = F.year("date") == year
    this, last = (lambda x: F.coalesce(F.sum(F.when(now, x)), F.lit(0))), (lambda x: F.coalesce(F.sum(F.when(~now, x)), F.lit(0)))
    amounts = ["q0", "q1", "r0", "r1"]
    spelled = unique_sales(dated).groupBy("channel", "region", "product_id").agg(
        last(F.col("quantity")).alias("q0"), this(F.col("quantity")).alias("q1"),
        last(exact("revenue")).alias("r0"), this(exact("revenue")).alias("r1"),
    )
    products = spelled.groupBy(
        tidy_label("channel").alias("channel"), tidy_label("region").alias("region"), "product_id"
    ).agg(*[F.sum(x).alias(x) for x in amounts])
    stays = (F.col("q0") > 0) & (F.col("q1") > 0)
    # Quotients of money are doubles; they cancel out between the effects.
    at_old_prices = F.col("q1") * F.col("r0").cast("double") / F.col("q0")
    rows = products.groupBy("channel", "region").agg(
        F.sum("r0").alias("before"), F.sum("r1").alias("after"), F.coalesce(F.sum(F.when(~stays, F.col("r1") - F.col("r0"))), F.lit(0)).alias("range"),
        *[F.sum(F.when(stays, F.col(x))).alias(x) for x in amounts], F.sum(F.when(stays, at_old_prices)).alias("s"),
    )
    average = F.col("r0").cast("double") / F.col("q0")
    amount = lambda x: half_up(F.coalesce(x, F.lit(0.0)), 2)
    return rows.select(
        "channel", "region", half_up("before", 2).alias(f"revenue_{year - 1}"), half_up("after", 2).alias(f"revenue_{year}"),
        amount(F.col("r1").cast("double") - F.col("s")).alias("price_effect"), amount(F.col("s") - F.col("q1") * average).alias("mix_effect"),
        amount((F.col("q1") - F.col("q0")) * average).alias("volume_effect"), half_up("range", 2).alias("range_effect"),
    )
