"""Monthly demand of each line type, forecast from its season and growth, against capacity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kandis.operators.planning import running_lines
from kandis.operators.sales import unique_sales

#: The product categories that each type of line makes.
LINE_CATEGORIES = {
    "chocolate": ["Schokolade", "Saisonware"],
    "gummy": ["Fruchtgummi"],
    "marzipan": ["Marzipan"],
    "packaging": ["Geschenkpackung"],
}


def monthly_units(sales: DataFrame, products: DataFrame, before: dt.date) -> DataFrame:
    """Net units sold per ``line_type`` and ``month`` (its first day) before a day."""
    made = F.create_map(*[F.lit(x) for t, names in LINE_CATEGORIES.items() for c in names for x in (c, t)])
    typed = products.select(F.col("id").alias("product_id"), F.try_element_at(made, "category").alias("line_type"))
    sold = unique_sales(sales.where(F.col("date") < F.lit(before)).select("id", "product_id", "date", "quantity"))
    return (
        sold.join(typed.where("line_type is not null"), "product_id")
        .groupBy("line_type", F.trunc("date", "month").alias("month")).agg(F.sum("quantity").alias("units"))
    )


def forecast_units(monthly: DataFrame, periods: DataFrame) -> DataFrame:
    """Units per ``basis``, ``line_type`` and month of the twelve from the basis's ``first`` on.

    Only earlier months count.  They form years that end where the forecast begins.  A
    month's forecast is the last year's total, carried on by the mean yearly growth, times
    the month's mean share of a year.  Growth needs two years with sales, else it is none.
    """
    ago = F.months_between("first", "month").cast("int") - 1
    known = monthly.join(F.broadcast(periods), F.col("month") < F.col("first")).select(
        "basis", "line_type", "units", F.floor(ago / 12).alias("year"), (11 - ago % 12).alias("at")
    )
    years = known.groupBy("basis", "line_type", "year").agg(F.sum("units").alias("total"), F.count("*").alias("months"))
    # The oldest year may be incomplete and would then tell neither size nor season.
    whole = years.where("total > 0 and (months = 12 or year = 0)")
    growth = whole.groupBy("basis", "line_type").agg(
        F.min_by("total", "year").alias("last"), F.max_by("total", "year").alias("oldest"),
        (F.max("year") - F.min("year")).alias("span"), F.count("*").alias("years"),
    ).withColumn("level", F.col("last") * F.when(F.col("span") > 0, F.pow(F.col("last") / F.col("oldest"), 1 / F.col("span"))).otherwise(1.0))
    shares = known.join(whole, ["basis", "line_type", "year"]).groupBy("basis", "line_type", "at").agg(
        F.sum(F.col("units") / F.col("total")).alias("share")
    )
    return shares.join(growth, ["basis", "line_type"]).select(
        "basis", "line_type", "at", (F.col("level") * F.col("share") / F.col("years")).alias("demand_units")
    )


def demand_vs_capacity(
    sales: DataFrame, products: DataFrame, lines: DataFrame, first_months: dict[str, dt.date], hours_per_day: int = 24
) -> DataFrame:
    """Forecast units against what running lines can make, for twelve months from each basis's first.

    Every basis learns only from sales before its own first month, so one that begins a year
    ago tests the method.  Line types without sales have no demand, those without running
    lines no capacity.
    """
    spark = sales.sparkSession
    periods = spark.createDataFrame(list(first_months.items()), "basis string, first date").coalesce(1)
    grid = periods.withColumn("line_type", F.explode(F.array(*map(F.lit, LINE_CATEGORIES)))).select(
        "*", F.posexplode(F.sequence("first", F.add_months("first", 11), F.expr("interval 1 month"))).alias("at", "month")
    )
    hourly = running_lines(lines).groupBy("line_type").agg(
        F.sum(F.col("capacity_per_hour") * F.col("efficiency_pct") / 100).alias("hourly")
    )
    forecast = forecast_units(monthly_units(sales, products, max(first_months.values())), periods)
    capacity = F.coalesce(F.col("hourly") * hours_per_day * F.dayofmonth(F.last_day("month")), F.lit(0.0))
    return grid.join(forecast, ["basis", "line_type", "at"], "left").join(hourly, "line_type", "left").select(
        "basis", "line_type", "month", F.coalesce("demand_units", F.lit(0.0)).alias("demand_units"), capacity.alias("capacity_units")
    ).withColumn("over_capacity", F.col("demand_units") > F.col("capacity_units"))
