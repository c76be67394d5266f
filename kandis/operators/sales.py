"""Sales analytics: lookups, monthly and seasonal totals, rankings and growth.

Inputs are the ``sales_history`` fact (one row per product, day and channel) and
the ``products`` catalogue.  Deliveries can repeat a sale in full under the same
id; every operator counts such a sale once.  Filters on ``date`` are written as
plain ranges so they reach the Parquet scan, and repeated sales are removed after
those filters, when fewer rows are left to shuffle.  The catalogue is a small
dimension; Spark broadcasts it when its size estimate allows, else it sort-merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up, mean_half_up, sum_half_up
from kandis.functions.text import ascii_fold, phrase_match

# Calendar months of each season in the seasonal history.
SEASON_MONTHS = {"easter": [1, 2, 3, 4], "christmas": [9, 10, 11, 12]}


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def in_range(col: str, start: str | dt.date, end: str | dt.date) -> Column:
    """Both ends inclusive; literal bounds so the predicate is pushed to the scan."""
    return F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end)))


def unique_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id (repeated deliveries are identical copies)."""
    return sales.dropDuplicates(["id"])


def month_key(col: str = "date") -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(F.col(col), "yyyy-MM")


def matching_sales(sales: DataFrame, products: DataFrame, phrase: str) -> DataFrame:
    """Sales of products whose name matches ``phrase``, with ``product_name``."""
    names = products.where(phrase_match("name", phrase)).select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name")
    )
    return sales.join(names, sales["product_id"] == names["_pid"], "inner").drop("_pid")


def sales_history_lookup(
    sales: DataFrame,
    products: DataFrame,
    phrase: str,
    start: str | dt.date,
    end: str | dt.date,
    channel: str | None = None,
    limit: int | None = 100,
) -> DataFrame:
    """Newest ``limit`` sales (date descending, id ascending) of matching products.

    An empty or missing channel applies no channel filter.  Without a limit all sales of
    the period come back, for true totals, and ``position`` is null.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    s = sales.where(in_range("date", start, end))
    if channel:
        s = s.where(F.col("channel") == F.lit(channel))
    s = s.select("id", "product_id", "date", "quantity", "revenue", "channel", "region")
    s = matching_sales(s, products, phrase)
    if limit is None:
        return unique_sales(s).select(
            "id", F.lit(None).cast("int").alias("position"), "date", "product_name", "quantity", "revenue", "channel", "region"
        )
    # Choose the newest ``limit`` distinct sales on (id, date) alone, then fetch only
    # those rows, so the wide columns of all matching sales are never shuffled.
    keys = unique_sales(s.select("id", "date")).orderBy(F.desc("date"), F.asc("id")).limit(limit).select("id")
    top = unique_sales(s.join(keys, "id", "left_semi"))
    ranked = top.withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("date"), F.asc("id")))
    )
    return ranked.select(
        "id", "position", "date", "product_name", "quantity", "revenue", "channel", "region"
    )


def sales_history_totals(lookup: DataFrame) -> DataFrame:
    """Count, quantity and revenue over the capped lookup rows (0, 0, 0.0 when empty)."""
    return lookup.agg(
        F.count(F.lit(1)).alias("total_records_shown"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.coalesce(sum_half_up("revenue", 2), F.lit(0.0)).alias("total_revenue"),
    )


def monthly_sales_summary(
    sales: DataFrame, products: DataFrame, phrase: str, year: int
) -> DataFrame:
    """Per month of ``year``: totals pooled over matching products and channels sold."""
    s = sales.where(in_range("date", dt.date(year, 1, 1), dt.date(year, 12, 31)))
    s = s.select("id", "product_id", "date", "quantity", "revenue", "channel")
    rows = unique_sales(matching_sales(s, products, phrase))
    return (
        rows.groupBy(month_key().alias("month"))
        .agg(
            F.sum("quantity").alias("total_quantity"),
            sum_half_up("revenue", 2).alias("total_revenue"),
            F.count(F.lit(1)).alias("num_transactions"),
            F.array_join(F.array_sort(F.collect_set("channel")), ",").alias("channels"),
        )
        .orderBy("month")
    )


def _year_month_totals(
    sales: DataFrame, products: DataFrame, phrase: str, month_start: int, month_end: int
) -> DataFrame:
    s = sales.where(F.month("date").between(month_start, month_end))
    s = s.select("id", "product_id", "date", "quantity", "revenue")
    rows = unique_sales(matching_sales(s, products, phrase))
    return rows.groupBy(F.year("date").alias("y"), F.month("date").alias("m")).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum(exact("revenue")).alias("revenue_exact"),
    )


def _year_text(col: str) -> Column:
    return F.lpad(F.col(col).cast("string"), 4, "0")


def _month_text(col: str) -> Column:
    return F.lpad(F.col(col).cast("string"), 2, "0")


def year_over_year(
    sales: DataFrame,
    products: DataFrame,
    phrase: str,
    month_start: int = 1,
    month_end: int = 12,
) -> DataFrame:
    """Quantity and revenue per year and month in a month range, across all years.

    A range whose start exceeds its end (11 to 2, say) selects no month.
    """
    totals = _year_month_totals(sales, products, phrase, month_start, month_end)
    return totals.orderBy("y", "m").select(
        _year_text("y").alias("year"),
        _month_text("m").alias("month"),
        "total_quantity",
        half_up("revenue_exact", 2).alias("total_revenue"),
    )


def yoy_growth(
    sales: DataFrame,
    products: DataFrame,
    phrase: str,
    month_start: int = 1,
    month_end: int = 12,
) -> DataFrame:
    """Year-over-year change per calendar month against the same month a year before.

    A missing previous year gives nulls; it never falls back to an older year.
    """
    cur = _year_month_totals(sales, products, phrase, month_start, month_end)
    prev = cur.select(
        (F.col("y") + 1).alias("_y"),
        F.col("m").alias("_m"),
        F.col("total_quantity").alias("prev_quantity"),
        F.col("revenue_exact").alias("_prev_rev"),
    )
    j = cur.join(prev, (cur["y"] == prev["_y"]) & (cur["m"] == prev["_m"]), "left")
    q_change = F.try_divide(
        exact(F.col("total_quantity") - F.col("prev_quantity")) * 100, exact("prev_quantity")
    )
    r_change = F.try_divide((F.col("revenue_exact") - F.col("_prev_rev")) * 100, F.col("_prev_rev"))
    return j.orderBy("y", "m").select(
        _year_text("y").alias("year"),
        _month_text("m").alias("month"),
        "total_quantity",
        half_up("revenue_exact", 2).alias("total_revenue"),
        "prev_quantity",
        F.col("_prev_rev").cast("double").alias("prev_revenue"),
        half_up(q_change, 1).alias("quantity_change_pct"),
        half_up(r_change, 1).alias("revenue_change_pct"),
    )


def season_months(season: str) -> list[int]:
    try:
        return SEASON_MONTHS[season]
    except KeyError:
        raise ValueError(f"unknown season {season!r}; expected one of {sorted(SEASON_MONTHS)}")


def _season_totals(
    sales: DataFrame, products: DataFrame, category: str, season: str, years: tuple[int, int] | None = None
) -> DataFrame:
    if years:  # literal dates, so that the scan skips other years
        sales = sales.where(in_range("date", dt.date(years[0], 1, 1), dt.date(years[1], 12, 31)))
    months = season_months(season)
    cat = products.where(F.col("category") == F.lit(category)).select(
        F.col("id").alias("_pid"), F.col("name").alias("product_name")
    )
    s = sales.where(F.month("date").isin(months)).select("id", "product_id", "date", "quantity", "revenue")
    rows = unique_sales(s.join(cat, s["product_id"] == cat["_pid"], "inner"))
    return rows.groupBy(
        F.year("date").alias("year"), F.month("date").alias("month"), "product_name"
    ).agg(
        F.sum("quantity").alias("total_quantity"),
        sum_half_up("revenue", 2).alias("total_revenue"),
        mean_half_up("quantity", 0).alias("avg_daily_quantity"),
    )


def seasonal_history(
    sales: DataFrame, products: DataFrame, category: str, season: str
) -> DataFrame:
    """Season-month totals per year and product name for one exact category.

    ``easter`` covers months 1-4 and ``christmas`` 9-12; products sharing a name are
    pooled.  ``avg_daily_quantity`` is the mean quantity per sale row.
    """
    return _season_totals(sales, products, category, season).orderBy("year", "month", "product_name")


def seasonal_projection(
    sales: DataFrame,
    products: DataFrame,
    category: str,
    season: str,
    target_year: int,
    default_growth: float = 1.06,
) -> DataFrame:
    """Projected season-month quantities for ``target_year``.

    Growth per name is last season's quantity over the season before, summed over
    the months present in both; without such months (or a positive base) it is
    ``default_growth``.
    """
    last, base = target_year - 1, target_year - 2
    q = _season_totals(sales, products, category, season, (base, last))
    by_month = q.groupBy("product_name", "month").agg(
        F.sum(F.when(F.col("year") == last, F.col("total_quantity"))).alias("q_last"),
        F.sum(F.when(F.col("year") == base, F.col("total_quantity"))).alias("q_base"),
    )
    both = F.col("q_last").isNotNull() & F.col("q_base").isNotNull()
    growth = by_month.groupBy("product_name").agg(
        F.sum(F.when(both, F.col("q_last"))).alias("_sl"),
        F.sum(F.when(both, F.col("q_base"))).alias("_sb"),
    ).select(
        F.col("product_name").alias("_name"),
        F.when(F.col("_sb") > 0, F.col("_sl") / F.col("_sb"))
        .otherwise(F.lit(float(default_growth)))
        .alias("growth"),
    )
    rows = by_month.where(F.col("q_last").isNotNull())
    j = rows.join(growth, rows["product_name"] == growth["_name"], "inner")
    return j.orderBy("product_name", "month").select(
        "product_name",
        "month",
        F.col("q_last").alias("last_quantity"),
        "growth",
        (F.col("q_last") * F.col("growth")).alias("projected_quantity"),
    )


def top_products(
    sales: DataFrame,
    products: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    k: int = 10,
) -> DataFrame:
    """The ``k`` products with the highest rounded revenue in a date range.

    Products are kept apart by id even when two share a name; ties go to the lower id.
    """
    s = unique_sales(
        sales.where(in_range("date", start, end)).select("id", "product_id", "quantity", "revenue")
    )
    totals = s.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity"),
        sum_half_up("revenue", 2).alias("total_revenue"),
    )
    cat = products.select(F.col("id").alias("_pid"), "name", "category")
    j = totals.join(cat, totals["product_id"] == cat["_pid"], "inner")
    order = [F.desc("total_revenue"), F.asc("product_id")]
    top = j.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "product_id", "position", "name", "category", "total_quantity", "total_revenue"
    )


def product_monthly_volume(sales: DataFrame, bar_unit: int = 2000) -> DataFrame:
    """Quantity per product id and month over the whole history, with a chart bar length."""
    s = unique_sales(sales.select("id", "product_id", "date", "quantity"))
    return s.groupBy("product_id", month_key().alias("month")).agg(
        F.sum("quantity").alias("total_quantity")
    ).withColumn("bar", F.floor(F.col("total_quantity") / F.lit(bar_unit)).cast("long"))


def channel_region_mix(
    sales: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Quantity, revenue and revenue share by channel, region, both and overall."""
    s = unique_sales(
        sales.where(in_range("date", start, end)).select("id", "channel", "region", "quantity", "revenue")
    )
    cube = s.cube("channel", "region").agg(
        F.grouping_id().alias("_gid"),
        F.sum("quantity").alias("total_quantity"),
        F.sum(exact("revenue")).alias("_rev"),
    )
    level = (
        F.when(F.col("_gid") == 0, "channel_region")
        .when(F.col("_gid") == 1, "channel")
        .when(F.col("_gid") == 2, "region")
        .otherwise("total")
    )
    # The cube has one row per distinct channel/region pair, not per sale, so the
    # grand total can be spread with an unpartitioned window.
    total = F.max(F.when(F.col("_gid") == 3, F.col("_rev"))).over(Window.partitionBy())
    return cube.select(
        level.alias("level"),
        "channel",
        "region",
        "total_quantity",
        half_up("_rev", 2).alias("total_revenue"),
        half_up(F.try_divide(F.col("_rev") * 100, total), 2).alias("revenue_share_pct"),
    )


def sales_period_totals(
    phrases: DataFrame, sales: DataFrame, products: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Number, quantity and revenue of all sales in a period, for every distinct ``phrase``.

    Sales are summed per product first, so phrases only meet the catalogue.  A phrase that
    matches nothing has zeros.
    """
    sold = (
        unique_sales(sales.where(in_range("date", start, end)).select("id", "product_id", "quantity", "revenue"))
        .groupBy("product_id").agg(F.count("*").alias("n"), F.sum("quantity").alias("q"), F.sum(exact("revenue")).alias("r"))
    )
    names = products.select(F.col("id").alias("product_id"), "name").distinct()
    asked = phrases.select("phrase").distinct()
    folded = asked.select(ascii_fold("phrase").alias("_folded")).distinct()
    matched = folded.join(names, phrase_match("name", F.col("_folded"))).select("_folded", "product_id").distinct()
    totals = matched.join(sold, "product_id").groupBy("_folded").agg(F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("r").alias("r"))
    return asked.join(totals, ascii_fold("phrase") == F.col("_folded"), "left").select(
        "phrase", F.coalesce("n", F.lit(0)).cast("long").alias("total_records"),
        F.coalesce("q", F.lit(0)).cast("long").alias("total_quantity"), F.coalesce(half_up("r", 2), F.lit(0.0)).alias("total_revenue"),
    )
