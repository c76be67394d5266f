"""Running totals looked up "as of" a date, without pairing every query with every event.

Questions such as "how many open orders on this line start on or before the due
date" are prefix sums over a date axis.  :func:`totals_as_of` adds up event values
per key and day, turns them into running totals with a window per key (its size is
bounded by the calendar span, not by the number of events), spreads the totals over
runs of equal totals listed per calendar month, and answers each query with an
equi-join on (key, month) plus a range test.  Queries after the last event day take
the final totals; queries before the first get 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_as_of(
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    values: Sequence[str],
    queries: DataFrame,
    query_date: str,
    prefix: str = "cum_",
) -> DataFrame:
    """``queries`` plus ``<prefix><value>`` = sum of ``value`` over the events with the
    same ``keys`` and ``date_col <= query_date``.  ``queries`` must carry ``keys``.  Events
    without a date never count."""
    daily = events.where(F.col(date_col).isNotNull()).groupBy(*keys, date_col).agg(*[F.sum(v).alias(v) for v in values])
    w = Window.partitionBy(*keys).orderBy(date_col)
    running = daily.select(
        *keys,
        F.col(date_col).alias("_day"),
        F.lead(date_col).over(w).alias("_next"),
        *[F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(prefix + v) for v in values],
    )
    # Each run of equal totals [day, next) is listed under every calendar month it
    # touches; a query then joins on (key, month) and picks the one run containing
    # its date.  A (key, month) bucket holds at most one run per day of the month,
    # however far apart the event dates are.
    inner = running.where(F.col("_next").isNotNull())
    grid = inner.select(
        *[F.col(k).alias("_g_" + k) for k in keys],
        "_day",
        "_next",
        F.explode(
            F.sequence(
                F.trunc(F.col("_day"), "month"),
                F.trunc(F.date_sub(F.col("_next"), 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_gmonth"),
        *[F.col(prefix + v).alias("_g" + v) for v in values],
    )
    final = running.where(F.col("_next").isNull()).select(
        *[F.col(k).alias("_f" + k) for k in keys],
        F.col("_day").alias("_last_day"),
        *[F.col(prefix + v).alias("_f" + v) for v in values],
    )
    g_cond = [F.col(k).eqNullSafe(F.col("_g_" + k)) for k in keys] + [
        F.trunc(F.col(query_date), "month") == F.col("_gmonth"),
        F.col(query_date) >= F.col("_day"),
        F.col(query_date) < F.col("_next"),
    ]
    j = queries.join(grid, g_cond, "left")
    f_cond = [F.col(k).eqNullSafe(F.col("_f" + k)) for k in keys]
    j = j.join(final, f_cond, "left")
    after_last = F.col(query_date) >= F.col("_last_day")
    out = j
    for v in values:
        out = out.withColumn(
            prefix + v,
            F.when(after_last, F.col("_f" + v))
            .when(F.col("_g" + v).isNotNull(), F.col("_g" + v))
            .otherwise(F.lit(0)),
        )
    drop = ["_day", "_next", "_gmonth", "_last_day"]
    drop += ["_g" + v for v in values] + ["_f" + v for v in values] + ["_f" + k for k in keys] + ["_g_" + k for k in keys]
    return out.drop(*drop)
