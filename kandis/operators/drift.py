"""Slow drifts of a line's measurements, found before single readings look bad.

Two cumulative sums follow each measurement, one for values above its usual level and one for
values below.  Such a sum, which never falls under zero, equals the plain running total less
its own minimum so far.  Totals and minima of single days are therefore computed in parallel
and handed on from day to day, so no line's history lies in one task.  They are kept in whole
billionths, which add up alike in any order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandis.storage import materialize

MEASURES = ["temperature_c", "humidity_pct", "weight_deviation_pct", "viscosity", "defect_rate_pct"]
_UNIT = 1_000_000_000


def _sums(watched: DataFrame) -> DataFrame:
    """``watched`` with ``sum``, the cumulative sum of ``step`` that never falls under zero."""
    key = ["line_id", "measure", "direction"]
    so_far = Window.partitionBy(*key, "day").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = watched.withColumn("total", F.sum("step").over(so_far)).withColumn("least", F.min("total").over(so_far))
    days = rows.groupBy(*key, "day").agg(F.sum("step").alias("moved"), F.min("total").alias("lowest"))
    earlier = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("moved").over(earlier), F.lit(0)))
    days = days.withColumn("least_before", F.coalesce(F.min(F.col("before") + F.col("lowest")).over(earlier), F.lit(0)))
    total = F.col("before") + F.col("total")
    least = F.least(F.lit(0), "least_before", F.col("before") + F.col("least"))
    return rows.join(days.drop("moved", "lowest"), [*key, "day"]).select(*key, "timestamp", "id", (total - least).alias("sum"))


def line_drift(
    readings: DataFrame, since: dt.datetime, slack: float = 0.5, limit: float = 10.0, most: float = 3.0
) -> DataFrame:
    """Per line and measure its usual level before ``since``, and the first drift from it after.

    A reading counts by its distance from the mean in standard deviations, ``most`` at the
    utmost, less ``slack``.  A drift is detected when their sum passes ``limit``; it started
    with the first reading after that sum was last zero.  Measures that never varied before
    ``since`` have no row; nulls are skipped.
    """
    values = readings.select("line_id", "timestamp", "id", F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]))).where("value is not null")
    start = F.lit(since).cast("timestamp_ntz")
    usual = values.where(F.col("timestamp") < start).groupBy("line_id", "measure").agg(
        F.avg("value").alias("baseline_mean"), F.stddev_samp("value").alias("baseline_sd"), (F.min("value") < F.max("value")).alias("varied")
    ).where("varied").drop("varied")
    usual = materialize(readings.sparkSession, usual)
    z = F.greatest(F.lit(-most), F.least(F.lit(most), (F.col("value") - F.col("baseline_mean")) / F.col("baseline_sd")))
    step = lambda sign: F.round((sign * F.col("z") - slack) * _UNIT).cast("long")
    watched = values.where(F.col("timestamp") >= start).join(usual, ["line_id", "measure"]).withColumn("z", z).select(
        "line_id", "measure", F.to_date("timestamp").alias("day"), "timestamp", "id",
        F.inline(F.array(*[F.struct(F.lit(name).alias("direction"), step(sign).alias("step")) for name, sign in (("up", 1), ("down", -1))])),
    )
    sums = materialize(readings.sparkSession, _sums(watched).withColumn("at", F.struct("timestamp", "id")).drop("timestamp", "id"))
    key = ["line_id", "measure"]
    found = sums.where(F.col("sum") > int(limit * _UNIT)).groupBy(*key).agg(F.min(F.struct("at", "direction")).alias("first")).select(
        *key, F.col("first.direction").alias("direction"), F.col("first.at").alias("detected")
    )
    before = sums.join(found, [*key, "direction"]).where("at <= detected")
    zero = before.where("sum = 0").groupBy(*key).agg(F.max("at").alias("zero"))
    began = before.join(zero, key, "left").where("zero is null or at > zero").groupBy(*key).agg(F.min("at.timestamp").alias("drift_start"))
    return usual.join(found, key, "left").join(began, key, "left").select(
        *key, "baseline_mean", "baseline_sd", "direction", "drift_start", F.col("detected.timestamp").alias("detected_at")
    )
