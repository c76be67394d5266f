"""Sales before Easter, aligned by the feast's moving date instead of the calendar month."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kandis.operators.sales import unique_sales

WEEKS = 12


def easter_sunday(year: int) -> dt.date:
    """Western Easter: the first Sunday after the Paschal full moon, on 22 March at the earliest."""
    century = year // 100
    corrected = century - century // 4 - (8 * century + 13) // 25  # leap days left out, less the moon's own drift
    age = (19 * (year % 19) + corrected + 15) % 30
    if age == 29 or (age == 28 and year % 19 > 10):
        age -= 1
    moon = dt.date(year, 3, 21) + dt.timedelta(age)
    return moon + dt.timedelta(6 - moon.weekday() or 7)


def _week_start(year: int, week: int) -> dt.date:
    return easter_sunday(year) - dt.timedelta(7 * week + 6)


def _sold(sales: DataFrame, products: DataFrame, category: str, first: dt.date, last: dt.date) -> DataFrame:
    """Sales of a category's products by name and date, repeated deliveries once."""
    names = products.where(F.col("category") == category).select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    within = sales.where(F.col("date").between(first, last)).select("id", "product_id", "date", "quantity")
    return unique_sales(within).join(names, "product_id")


def _weeks(sales: DataFrame, products: DataFrame, category: str, year: int) -> DataFrame:
    """Quantity per product name and week before the Easter of ``year``."""
    feast = easter_sunday(year)
    sold = _sold(sales, products, category, _week_start(year, WEEKS), feast - dt.timedelta(7))
    return sold.groupBy("product_name", F.expr(f"cast(datediff(date'{feast}', date) div 7 as int)").alias("week")).agg(F.sum("quantity").alias("quantity"))


def _growth(last: DataFrame, before: DataFrame, place: str, default: float) -> DataFrame:
    """Per name the growth between two seasons over the places in which both have sales."""
    both = last.join(before.withColumnRenamed("quantity", "earlier"), ["product_name", place]).groupBy("product_name")
    return both.agg(F.when(F.sum("earlier") > 0, F.sum("quantity") / F.sum("earlier")).otherwise(default).alias("growth"))


def easter_projection(sales: DataFrame, products: DataFrame, category: str, target_year: int, default_growth: float = 1.06) -> DataFrame:
    """Projected quantity per product name and week before the Easter of ``target_year``.

    Last year's week is scaled by the name's growth over the year before, or by
    ``default_growth`` if the years share no week with sales.  The last days before Easter are
    left out.
    """
    last, before = (_weeks(sales, products, category, target_year - k) for k in (1, 2))
    starts = F.date_sub(F.lit(easter_sunday(target_year)), F.col("week") * 7 + 6)
    return last.join(_growth(last, before, "week", default_growth), "product_name", "left").select(
        "product_name", "week", starts.alias("week_start"), F.col("quantity").alias("last_quantity"),
        F.coalesce("growth", F.lit(default_growth)).alias("growth"),
    ).withColumn("projected_quantity", F.col("last_quantity") * F.col("growth"))


def _by_month(sales: DataFrame, products: DataFrame, category: str, year: int, default_growth: float) -> DataFrame:
    """The same weeks projected from last year's calendar months, each spread evenly over its days."""
    months = lambda y: _sold(sales, products, category, dt.date(y, 1, 1), dt.date(y, 4, 30)).groupBy(
        "product_name", F.month("date").alias("month")
    ).agg(F.sum("quantity").alias("quantity"))
    last, before = months(year - 1), months(year - 2)
    days = Counter((w, (_week_start(year, w) + dt.timedelta(i)).month) for w in range(1, WEEKS + 1) for i in range(7))
    shares = [(w, m, n / calendar.monthrange(year, m)[1]) for (w, m), n in days.items()]
    weeks = sales.sparkSession.createDataFrame(shares, "week int, month int, share double")
    return last.join(_growth(last, before, "month", default_growth), "product_name", "left").join(weeks, "month").groupBy("product_name", "week").agg(
        F.sum(F.col("quantity") * F.coalesce("growth", F.lit(default_growth)) * F.col("share")).alias("projected_quantity")
    )


def backtest(sales: DataFrame, products: DataFrame, category: str, year: int, default_growth: float = 1.06) -> DataFrame:
    """One row: the share of ``year``'s quantity by which each way of projecting it would have missed."""
    actual = _weeks(sales, products, category, year)

    def error(projected: DataFrame) -> DataFrame:
        missed: Column = F.abs(F.coalesce("projected_quantity", F.lit(0)) - F.coalesce("quantity", F.lit(0)))
        return projected.select("product_name", "week", "projected_quantity").join(actual, ["product_name", "week"], "full").agg(
            F.try_divide(F.sum(missed), F.sum("quantity")).alias("error")
        )

    by_feast = error(easter_projection(sales, products, category, year, default_growth)).withColumnRenamed("error", "easter_error")
    return by_feast.crossJoin(error(_by_month(sales, products, category, year, default_growth)).withColumnRenamed("error", "month_error"))
