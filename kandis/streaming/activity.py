"""Streaming jobs over the agent activity stream: the activity log, per-consumer
tails and continuously maintained agent states.

Re-delivered events (same ``seq``) are dropped by Spark's streaming de-duplication.
It keeps no watermark, because an event must be kept however late it arrives; its
state holds one key per event, which a RocksDB state store keeps on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandis.operators import events as ev
from kandis.streaming.common import batch_writer, latest_per_key, read_batches, run_all_to_end, run_to_end, table_stream

_STATUS_EVENTS = ("agent_start", "agent_end", "error")


def activity_log(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Append the typed activity log from the stream; returns the log table."""
    stream = table_stream(spark, tables_dir, "activity_events").dropDuplicates(["seq"])
    log = ev.activity_log_rows(stream)
    out = f"{folder}/log"
    run_to_end(log.writeStream.format("parquet").option("path", out).outputMode("append"), f"{folder}/_checkpoint")
    return spark.read.parquet(out)


def tail_events(
    spark: SparkSession, tables_dir: str, folder: str, consumers: list[str], since_epoch: float
) -> DataFrame:
    """Deliver every event from ``since_epoch`` on to each consumer independently.

    Each consumer has its own stream, sink and checkpoint, and all run side by side, so
    a slow or failing consumer neither loses events nor holds back another.
    """
    cols = ["seq", "timestamp", "event_type", "agent", "detail"]
    tails, parts = {}, []
    for consumer in consumers:
        stream = table_stream(spark, tables_dir, "activity_events")
        tail = stream.where(F.col("timestamp") >= F.lit(float(since_epoch))).dropDuplicates(["seq"]).select(*cols)
        tails[f"{folder}/{consumer}/_checkpoint"] = (
            tail.writeStream.format("parquet").option("path", f"{folder}/{consumer}/events").outputMode("append")
        )
    run_all_to_end(tails)
    for consumer in consumers:
        events = spark.read.parquet(f"{folder}/{consumer}/events")
        parts.append(events.select(F.lit(consumer).alias("consumer"), *cols))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


_OUT_SCHEMA = "agent string, last struct<event_type: string, ts: double, seq: long>, clock double"


def agent_status_stream(spark: SparkSession, tables_dir: str, folder: str, idle_after: float = 5.0) -> DataFrame:
    """Maintain per-agent state from the stream; writes and returns the status table.

    An agent's last status event by (timestamp, seq) counts, however late events arrive.
    Spark aggregates them before the shuffle, so a busy agent is no burden to one task.

    The idle timer runs on event time: an agent that ended is 'done' until the
    stream's clock (its newest event time) is ``idle_after`` seconds past the end,
    then 'idle'; any newer status event replaces the pending timer.
    """
    stream = table_stream(spark, tables_dir, "activity_events").select("agent", "timestamp", "seq", "event_type")
    is_status = F.col("event_type").isin(*_STATUS_EVENTS)
    states = stream.groupBy("agent").agg(
        F.max_by(
            F.struct("event_type", F.col("timestamp").alias("ts"), "seq"), F.when(is_status, F.struct("timestamp", "seq"))
        ).alias("last"),
        F.max("timestamp").alias("clock"),
    )
    updates = f"{folder}/updates"
    run_to_end(states.writeStream.foreachBatch(batch_writer(updates)).outputMode("update"), f"{folder}/_checkpoint")
    current_agent_states(spark, updates, idle_after).write.mode("overwrite").parquet(f"{folder}/status")
    return spark.read.parquet(f"{folder}/status")


def current_agent_states(spark: SparkSession, updates: str, idle_after: float = 5.0) -> DataFrame:
    batches = read_batches(spark, updates, _OUT_SCHEMA + ", batch_id long")
    latest = latest_per_key(batches, ["agent"])
    # One row per agent: the stream's clock is the newest event time of any agent.
    clock = F.max("clock").over(Window.partitionBy())
    kind, ts = F.col("last.event_type"), F.col("last.ts")
    status = (
        F.when(kind == "agent_start", "working")
        .when(kind == "error", "error")
        .when((kind == "agent_end") & (F.col("_clock") - ts < idle_after), "done")
        .otherwise("idle")
    )
    return latest.withColumn("_clock", clock).select("agent", status.alias("status"), ts.alias("status_ts"))
