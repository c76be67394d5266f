"""Production-line quality: newest readings, summaries, anomalies, trends and limits.

Readings arrive late and are sometimes re-sent, so "newest" always means by
timestamp, then id, both descending; a re-sent reading is a row like any other.
Per-line top-n lists use ``row_number() <= n`` over a window partitioned by line,
which Spark plans as a map-side group limit: each task keeps only n rows per line
before the shuffle, so a line that produces most of the readings does not
overload one task.  All answers cover every line in one job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up, mean_half_up
from kandis.functions.times import ntz, ntz_seconds

FLAGGED = ["warning", "critical"]

# Temperature set points per line type (degrees Celsius).
DEFAULT_TARGETS = {"chocolate": 31.5, "gummy": 85.0, "marzipan": 22.0, "packaging": 20.0}

READING_COLUMNS = [
    "timestamp",
    "temperature_c",
    "humidity_pct",
    "weight_deviation_pct",
    "viscosity",
    "defect_rate_pct",
    "status",
]


def newest_first() -> Window:
    return Window.partitionBy("line_id").orderBy(F.desc("timestamp"), F.desc("id"))


def newest_readings(readings: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` readings of every line with their rank ``rn`` (1 = newest)."""
    ranked = readings.withColumn("rn", F.row_number().over(newest_first()))
    return ranked.where(F.col("rn") <= n)


def _line_names(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("id").alias("_lid"), F.col("name").alias("line_name"), F.col("type").alias("line_type"))


def _known_lines(df: DataFrame, lines: DataFrame) -> DataFrame:
    names = _line_names(lines)
    return df.join(names, df["line_id"] == names["_lid"], "inner").drop("_lid")


def recent_readings(readings: DataFrame, lines: DataFrame, hours: int = 24) -> DataFrame:
    """The newest ``hours * 4`` readings per line with the line's name and type.

    ``hours`` follows the plant's convention of four readings an hour: it is a row
    count, not a time range.  Readings of unknown lines drop out.
    """
    top = newest_readings(readings, hours * 4)
    return _known_lines(top, lines).select(
        "id", "line_id", "rn", *READING_COLUMNS, "line_name", "line_type"
    )


def reading_summary(recent: DataFrame) -> DataFrame:
    """Per line over :func:`recent_readings`: count, rounded ranges and means, flags."""
    def rng(col: str, name: str, digits: int):
        return [
            half_up(F.min(exact(col)), digits).alias(f"{name}_min"),
            half_up(F.max(exact(col)), digits).alias(f"{name}_max"),
            mean_half_up(col, digits).alias(f"{name}_avg"),
        ]

    return recent.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings_count"),
        *rng("temperature_c", "temp", 1),
        *rng("humidity_pct", "humidity", 1),
        *rng("weight_deviation_pct", "weight_dev", 2),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "critical").alias("criticals"),
    )


def anomaly_details(
    readings: DataFrame, lines: DataFrame, lookback: int = 48, limit: int = 10
) -> DataFrame:
    """Per line, the newest ``limit`` flagged readings among its newest ``lookback``."""
    top = _known_lines(newest_readings(readings, lookback), lines)
    flagged = top.where(F.col("status").isin(FLAGGED))
    ranked = flagged.withColumn(
        "rank", F.row_number().over(Window.partitionBy("line_id").orderBy("rn"))
    ).where(F.col("rank") <= limit)
    return ranked.select(
        "id", "line_id", "rank", "timestamp", "status", "temperature_c", "humidity_pct",
        "weight_deviation_pct", "defect_rate_pct",
    )


def anomaly_summary(
    readings: DataFrame, lines: DataFrame, lookback: int = 48, threshold: float = 1.5
) -> DataFrame:
    """Per line: flagged readings among the newest ``lookback``, advice and trend.

    The trend compares the mean temperature of the 4 newest readings with that of
    readings 5-8 (0 when there are none); a difference above ``threshold`` is
    RISING or FALLING.  Lines with fewer than 4 readings are stable.  The comparison
    is done on exact sums, so a difference of exactly ``threshold`` stays stable.
    """
    top = _known_lines(newest_readings(readings, max(lookback, 8)), lines)
    t = exact("temperature_c")
    agg = top.groupBy("line_id", "line_name").agg(
        F.count_if((F.col("rn") <= lookback) & F.col("status").isin(FLAGGED)).alias("anomalies_found"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("rn") <= 4, t)).alias("_s1"),
        F.coalesce(F.sum(F.when(F.col("rn").between(5, 8), t)), F.lit(0)).alias("_s2"),
        F.count_if(F.col("rn").between(5, 8)).alias("_c2"),
    )
    # recent - older = num / den with den > 0, from exact sums.
    num = F.when(F.col("_c2") == 0, F.col("_s1")).otherwise(F.col("_c2") * F.col("_s1") - 4 * F.col("_s2"))
    den = F.when(F.col("_c2") == 0, F.lit(4)).otherwise(4 * F.col("_c2"))
    limit = F.lit(Decimal(str(threshold))) * den
    trend = (
        F.when(F.col("_n") < 4, "stable")
        .when(num > limit, "RISING — potential issue")
        .when(-num > limit, "FALLING — potential issue")
        .otherwise("stable")
    )
    advice = F.when(F.col("anomalies_found") > 0, "Review SOP documentation for corrective actions").otherwise(
        "No anomalies detected"
    )
    return agg.select(
        "line_id", "line_name", "anomalies_found", advice.alias("recommendation"), trend.alias("temperature_trend")
    )


def lines_status(
    lines: DataFrame, readings: DataFrame, as_of: str | dt.date, days: int = 3
) -> DataFrame:
    """Every line with its warnings and criticals since midnight ``days`` before ``as_of``."""
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    cutoff = dt.datetime.combine(day - dt.timedelta(days=days), dt.time())
    counts = readings.where(F.col("timestamp") >= ntz(cutoff)).groupBy("line_id").agg(
        F.count_if(F.col("status") == "warning").alias("recent_warnings"),
        F.count_if(F.col("status") == "critical").alias("recent_criticals"),
    )
    j = lines.join(counts, lines["id"] == counts["line_id"], "left")
    return j.select(
        lines["id"], "name", "type", "capacity_per_hour", "status", "efficiency_pct",
        F.coalesce("recent_warnings", F.lit(0)).alias("recent_warnings"),
        F.coalesce("recent_criticals", F.lit(0)).alias("recent_criticals"),
    )


def targets_frame(spark: SparkSession, targets: dict[str, float] | None = None) -> DataFrame:
    """The temperature set points as a small table (line_type, target_c)."""
    items = sorted((targets or DEFAULT_TARGETS).items())
    return spark.createDataFrame(items, "line_type string, target_c double")


def _targeted_readings(
    readings: DataFrame, lines: DataFrame, targets: DataFrame, pause: float, stop: float
) -> DataFrame:
    """Readings of existing lines whose type has a target, with deviation and action."""
    lt = lines.select(F.col("id").alias("_lid"), F.col("type").alias("_type"))
    lt = lt.join(F.broadcast(targets), lt["_type"] == targets["line_type"], "inner").select("_lid", "target_c")
    r = readings.join(lt, readings["line_id"] == lt["_lid"], "inner")
    dev = exact("temperature_c") - exact("target_c")
    r = r.withColumn("_dev", dev)
    action = (
        F.when(F.abs(F.col("_dev")) > F.lit(Decimal(str(stop))), "STOP")
        .when(F.abs(F.col("_dev")) > F.lit(Decimal(str(pause))), "PAUSE")
        .otherwise("OK")
    )
    return r.withColumn("action", action).withColumn("deviation", F.col("_dev").cast("double"))


def temperature_escalation(
    readings: DataFrame,
    lines: DataFrame,
    targets: DataFrame,
    pause: float = 2.0,
    stop: float = 5.0,
    max_per_hour: int = 3,
) -> DataFrame:
    """Per reading: deviation from target, PAUSE/STOP action and hourly fluctuation.

    ``deviations_last_hour`` counts the line's PAUSE or STOP readings in
    ``[t - 3599 s, t]``.  Instead of one window over a line's whole history, rows
    are grouped by line and clock hour; each deviating reading is also copied into
    the next hour's group as a marker, so every one-hour frame finds all of its
    rows inside its own small (line, hour) partition.
    """
    r = _targeted_readings(readings, lines, targets, pause, stop)
    r = r.withColumn("_t", ntz_seconds("timestamp")).withColumn(
        "_w", F.when(F.col("action") != "OK", 1).otherwise(0)
    )
    keep = ["id", "line_id", "timestamp", "deviation", "action"]
    rows = r.select(*keep, "_t", F.floor(F.col("_t") / 3600).alias("_h"), "_w", F.lit(True).alias("_row"))
    marks = r.where(F.col("_w") == 1).select(
        F.lit(None).cast("long").alias("id"),
        "line_id",
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit(None).cast("double").alias("deviation"),
        F.lit(None).cast("string").alias("action"),
        "_t",
        (F.floor(F.col("_t") / 3600) + 1).alias("_h"),
        "_w",
        F.lit(False).alias("_row"),
    )
    frame = Window.partitionBy("line_id", "_h").orderBy("_t").rangeBetween(-3599, 0)
    counted = rows.unionByName(marks).withColumn("deviations_last_hour", F.sum("_w").over(frame).cast("long"))
    return counted.where(F.col("_row")).select(
        *keep, "deviations_last_hour", (F.col("deviations_last_hour") > max_per_hour).alias("fluctuation")
    )


def reading_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of temperature and defect rate per line.

    ``percentile_approx`` merges per-task sketches, so it needs no sort of a line's
    readings; with the default accuracy the rank error is at most 0.01% of the count.
    """
    return readings.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature_c", [0.5, 0.95], accuracy).alias("_t"),
        F.percentile_approx("defect_rate_pct", [0.5, 0.95], accuracy).alias("_d"),
    ).select(
        "line_id",
        "readings",
        F.col("_t")[0].alias("temp_p50"),
        F.col("_t")[1].alias("temp_p95"),
        F.col("_d")[0].alias("defect_p50"),
        F.col("_d")[1].alias("defect_p95"),
    )
