"""JSON reports: one document per search phrase or per line, as the plant's tools
return them to their callers.

Detail lists are capped before they are collected (20 sales, 12 readings, 10
anomalies), so no document grows with the data; the ranking that picks them runs
as a per-key group limit on every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from kandis.functions.numbers import exact, half_up
from kandis.functions.text import phrase_match
from kandis.functions.times import ntz_text
from kandis.operators import quality
from kandis.operators.sales import in_range, unique_sales

def json_report(
    summary: DataFrame,
    detail: DataFrame,
    keys: list[str],
    order_by: list[str],
    limit: int,
    detail_name: str = "rows",
    report_name: str = "report",
) -> DataFrame:
    """One JSON document per key: the summary's fields plus the first ``limit``
    detail rows in ``order_by`` order as a list named ``detail_name``.

    Detail rows are ranked per key with a group limit before they are collected, so
    each document holds at most ``limit`` of them; keys without detail rows get an
    empty list.
    """
    fields = [c for c in detail.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    top = detail.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= limit)
    lists = top.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_pos", F.struct(*fields).alias("r")))).alias("_items")
    )
    j = summary.join(lists, keys, "left")
    items = F.transform("_items", lambda x: x["r"])
    empty = F.array().cast(ArrayType(lists.schema["_items"].dataType.elementType["r"].dataType))
    doc = F.struct(*[F.col(c) for c in summary.columns], F.coalesce(items, empty).alias(detail_name))
    return j.select(*keys, F.to_json(doc, {"ignoreNullFields": "false"}).alias(report_name))


def search_phrases(spark: SparkSession, phrases: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in phrases], "search string")


def sales_lookup_report(
    sales: DataFrame,
    products: DataFrame,
    phrases: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    limit: int = 100,
    shown: int = 20,
) -> DataFrame:
    """One JSON report per phrase (column ``search``): totals over the newest
    ``limit`` matching sales and the first ``shown`` of them."""
    names = phrases.join(
        products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
        phrase_match(F.col("product_name"), F.col("search")),
        "inner",
    )
    s = sales.where(in_range("date", start, end)).select(
        "id", "product_id", "date", "quantity", "revenue", "channel", "region"
    )
    rows = s.join(names, "product_id", "inner").dropDuplicates(["search", "id"])
    w = Window.partitionBy("search").orderBy(F.desc("date"), F.asc("id"))
    top = rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
    line = F.struct(
        F.date_format("date", "yyyy-MM-dd").alias("date"), "product_name", "quantity", "revenue", "channel", "region"
    )
    per = top.groupBy("search").agg(
        F.count(F.lit(1)).alias("total_records_shown"),
        F.sum("quantity").alias("total_quantity"),
        half_up(F.sum(exact("revenue")), 2).alias("total_revenue"),
        F.array_sort(F.collect_list(F.when(F.col("position") <= shown, F.struct("position", line.alias("row"))))).alias("_rows"),
    )
    j = phrases.join(per, "search", "left")
    report = F.struct(
        F.col("search"),
        F.coalesce("total_records_shown", F.lit(0)).alias("total_records_shown"),
        F.coalesce("total_quantity", F.lit(0)).alias("total_quantity"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.transform("_rows", lambda x: x["row"]), F.array().cast(
            "array<struct<date:string,product_name:string,quantity:bigint,revenue:double,channel:string,region:string>>"
        )).alias("sales"),
    )
    return j.select("search", F.to_json(report).alias("report"))


def _reading_struct(prefix_cols: list[str]) -> F.Column:
    fields = [ntz_text("timestamp").alias("timestamp")]
    fields += [F.col(c) for c in prefix_cols]
    return F.struct(*fields)


def line_quality_report(
    readings: DataFrame, lines: DataFrame, hours: int = 24, shown: int = 12, lookback: int = 48,
    limit: int = 10, threshold: float = 1.5,
) -> DataFrame:
    """One JSON quality report per line with readings."""
    recent = quality.recent_readings(readings, lines, hours)
    summary = quality.reading_summary(recent)
    trend = quality.anomaly_summary(readings, lines, lookback, threshold)
    details = quality.anomaly_details(readings, lines, lookback, limit).join(
        quality.newest_readings(readings, lookback).select("id", "viscosity"), "id"
    )
    shown_rows = recent.where(F.col("rn") <= shown).groupBy("line_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rn", _reading_struct(["temperature_c", "humidity_pct", "weight_deviation_pct", "viscosity",
                                   "defect_rate_pct", "status"]).alias("r")))).alias("_readings")
    )
    anomaly_rows = details.groupBy("line_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "rank", _reading_struct(["temperature_c", "humidity_pct", "weight_deviation_pct", "viscosity",
                                     "defect_rate_pct", "status"]).alias("r")))).alias("_anoms")
    )
    summary_cols = [c for c in summary.columns if c != "line_id"]
    j = (
        summary.join(trend, "line_id", "inner")
        .join(shown_rows, "line_id", "left")
        .join(anomaly_rows, "line_id", "left")
    )
    empty = F.array()
    report = F.struct(
        "line_id",
        "line_name",
        F.struct(*summary_cols).alias("summary"),
        "anomalies_found",
        "temperature_trend",
        "recommendation",
        F.coalesce(F.transform("_readings", lambda x: x["r"]), empty).alias("readings"),
        F.coalesce(F.transform("_anoms", lambda x: x["r"]), empty).alias("anomaly_details"),
    )
    return j.select("line_id", F.to_json(report, {"ignoreNullFields": "false"}).alias("report"))
