"""Streaming jobs over sensor readings: de-duplicated ingest with a quarantine,
hourly alert counts and sliding-window temperature deviations.

The aggregating jobs keep Spark's streaming state per (line, hour) or (line,
window) with no watermark, so a reading is counted however late it arrives; the
state is bounded by lines times calendar hours, not by the number of readings.
Changed groups are written per micro-batch and readers take each group's latest
version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.functions.numbers import exact
from kandis.operators import quality
from kandis.sources.tables import Tables
from kandis.streaming.common import batch_writer, latest_per_key, read_batches, run_to_end, table_stream

READING_KEY = [
    "line_id", "timestamp", "temperature_c", "humidity_pct", "weight_deviation_pct", "viscosity",
    "defect_rate_pct", "status",
]
READING_COLUMNS = ["id"] + READING_KEY


_STORED_SCHEMA = (
    "id long, line_id long, timestamp timestamp_ntz, temperature_c double, humidity_pct double, "
    "weight_deviation_pct double, viscosity double, defect_rate_pct double, status string, day date, batch_id long"
)


def _key_hash(df: DataFrame) -> DataFrame:
    """A null-safe identity of a reading's values (all columns but the id)."""
    return df.withColumn("_key", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in READING_KEY]))


def readings_stream_ingest(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Ingest readings continuously: keep the lowest id of re-sent readings,
    quarantine readings of unknown lines and append the rest partitioned by day.

    Each micro-batch keeps its lowest id per reading and compares it with what
    earlier batches stored for the same values, looking only at the batch's days:
    a reading already stored under a lower id is dropped; one stored under a higher
    id is appended and the higher id is recorded as superseded.  Every batch writes
    to its own ``batch_id`` partition, so a retried batch overwrites itself.
    """
    lines = Tables(spark, tables_dir).production_lines.select(F.col("id").alias("_lid"))
    readings_path = f"{folder}/readings"
    superseded_path = f"{folder}/superseded"
    quarantine_path = f"{folder}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        b = _key_hash(batch).withColumn("day", F.to_date("timestamp"))
        first = b.groupBy("_key", *READING_KEY, "day").agg(F.min("id").alias("id"))
        replaced = None
        earlier = [x for x in (read_batches(spark, p, _STORED_SCHEMA) for p in (readings_path, quarantine_path)) if x is not None]
        if earlier:
            stored = earlier[0].unionByName(earlier[-1]) if len(earlier) > 1 else earlier[0]
            # As literals, the days choose the stored folders that are read.
            days = [r.day for r in batch.select(F.to_date("timestamp").alias("day")).distinct().collect()]
            seen = stored.where((F.col("batch_id") < batch_id) & F.col("day").isin(days))
            seen = _key_hash(seen.select(*READING_COLUMNS)).groupBy("_key", *READING_KEY).agg(
                F.min("id").alias("_seen_id")
            )
            cond = [first["_key"] == seen["_key"]] + [first[c].eqNullSafe(seen[c]) for c in READING_KEY]
            j = first.join(seen, cond, "left").select(first["*"], seen["_seen_id"])
            replaced = j.where(F.col("_seen_id") > F.col("id")).select(F.col("_seen_id").alias("id"))
            first = j.where(F.col("_seen_id").isNull() | (F.col("_seen_id") > F.col("id"))).drop("_seen_id")
        known = first.join(lines, first["line_id"] == lines["_lid"], "left_semi")
        unknown = first.join(lines, first["line_id"] == lines["_lid"], "left_anti")
        known.select(*READING_COLUMNS, "day").write.mode("overwrite").partitionBy("day").parquet(
            f"{readings_path}/batch_id={batch_id}"
        )
        if replaced is not None:
            replaced.write.mode("overwrite").parquet(f"{superseded_path}/batch_id={batch_id}")
        unknown.select(*READING_COLUMNS, "day", F.lit("unknown_line").alias("reason")).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}"
        )

    stream = table_stream(spark, tables_dir, "quality_metrics")
    run_to_end(stream.writeStream.foreachBatch(process), f"{folder}/_checkpoint")
    return current_readings(spark, folder)


def current_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The ingested readings without those superseded by a re-sent copy's lower id."""
    return _without_superseded(spark, folder, "readings")


def quarantined_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings of unknown lines, each once, whatever deliveries they came in."""
    return _without_superseded(spark, folder, "quarantine")


def _without_superseded(spark: SparkSession, folder: str, name: str) -> DataFrame:
    stored = read_batches(spark, f"{folder}/{name}", _STORED_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], _STORED_SCHEMA).select(*READING_COLUMNS)
    superseded = read_batches(spark, f"{folder}/superseded", "id long, batch_id long")
    rows = stored.select(*READING_COLUMNS)
    if superseded is not None:
        rows = rows.join(superseded.select("id").distinct(), "id", "left_anti")
    return rows.select(*READING_COLUMNS)


_HOURLY_SCHEMA = (
    "line_id long, hour_start timestamp_ntz, readings long, warnings long, criticals long, "
    "temp_sum decimal(34,6), temp_n long, batch_id long"
)


def reading_alerts_hourly_stream(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Per line and clock hour: readings, warnings, criticals and mean temperature."""
    stream = table_stream(spark, tables_dir, "quality_metrics")
    # Built from the wall-clock fields, so the hour stays zone-less (date_trunc would
    # pass through the session time zone and merge hours around clock changes).
    ts = F.col("timestamp")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    hourly = stream.groupBy("line_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("status") == "warning").alias("warnings"),
        F.count_if(F.col("status") == "critical").alias("criticals"),
        F.sum(exact("temperature_c")).alias("temp_sum"),
        F.count("temperature_c").alias("temp_n"),
    )
    updates = f"{folder}/updates"
    run_to_end(hourly.writeStream.foreachBatch(batch_writer(updates)).outputMode("update"), f"{folder}/_checkpoint")
    latest = latest_per_key(read_batches(spark, updates, _HOURLY_SCHEMA), ["line_id", "hour_start"])
    return latest.select(
        "line_id", "hour_start", "readings", "warnings", "criticals",
        (F.col("temp_sum").cast("double") / F.col("temp_n")).alias("avg_temperature"),
    )


_WINDOW_SCHEMA = (
    "line_id long, window_start timestamp_ntz, window_end timestamp_ntz, readings long, deviations long, "
    "batch_id long"
)


def temperature_escalation_stream(
    spark: SparkSession, tables_dir: str, folder: str, pause: float = 2.0, max_per_hour: int = 3
) -> DataFrame:
    """Hourly windows sliding every 5 minutes: readings and deviations per line."""
    t = Tables(spark, tables_dir)
    targets = quality.targets_frame(spark)
    lt = t.production_lines.select(F.col("id").alias("line_id"), F.col("type").alias("line_type")).join(
        F.broadcast(targets), "line_type", "inner"
    )
    stream = table_stream(spark, tables_dir, "quality_metrics").join(lt, "line_id", "inner")
    deviates = F.abs(exact("temperature_c") - exact("target_c")) > F.lit(pause).cast("decimal(24,6)")
    windows = stream.groupBy("line_id", F.window("timestamp", "1 hour", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(deviates).alias("deviations")
    ).select(
        "line_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "readings", "deviations"
    )
    updates = f"{folder}/updates"
    run_to_end(windows.writeStream.foreachBatch(batch_writer(updates)).outputMode("update"), f"{folder}/_checkpoint")
    latest = latest_per_key(read_batches(spark, updates, _WINDOW_SCHEMA), ["line_id", "window_start"])
    return latest.select(
        "line_id", "window_start", "window_end", "readings", "deviations",
        (F.col("deviations") > max_per_hour).alias("fluctuation"),
    )
