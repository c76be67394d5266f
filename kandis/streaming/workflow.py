"""Streaming jobs over the feasibility workflow: step states and approval decisions.

Each run keeps a small state: the earliest declaration of its steps and the last event of each
step, by event time, so late and repeated deliveries change nothing.  A batch therefore reads
no earlier events.  A timer clears the state of runs without new events; their last result
stays in the table.

Approvals depend on event times too: a completion that arrives after the decision still
validates it.  Decisions and workflow events therefore arrive as one stream, and each
micro-batch derives the approvals of the runs it names from all their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from kandis.operators import workflow as wf
from kandis.sources.schemas import DECISIONS
from kandis.streaming.common import batch_writer, read_batches, rocksdb_state, run_to_end, table_stream

_OUT_SCHEMA = (
    "run_id string, step string, position int, state string, result string, elapsed double, "
    "requires_approval boolean, error string"
)
_APPROVAL_SCHEMA = (
    "run_id string, step string, approved boolean, rejection_reason string, valid_decisions long, decided_at timestamp"
)
_STEP_RESULT = "event string, result string, elapsed double, requires_approval boolean, error string"
#: What approvals need of a workflow event.
_STEP_FIELDS = ["seq", "ts", "run_id", "event", "steps", "step"]


def _history(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store a micro-batch at ``path``; returns all stored rows of the runs it names."""
    batch_writer(path)(batch, batch_id)
    stored = read_batches(batch.sparkSession, path).where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).select("run_id").distinct()
    return stored.drop("batch_id").join(touched, "run_id", "left_semi")


class RunStates(StatefulProcessor):
    """Step states of one run from its events (``at``: microseconds), forgotten ``keep``
    after the last of them."""

    def __init__(self, keep: dt.timedelta):
        self._keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._start = handle.getValueState("start", "at long, seq long, steps array<string>")
        self._steps = handle.getMapState("steps", "step string", f"at long, seq long, {_STEP_RESULT}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        latest = 0
        for e in rows:
            latest = max(latest, e.at)
            if e.event == "pipeline_start":
                known = self._start.get() if self._start.exists() else None
                if known is None or (e.at, e.seq) < (known[0], known[1]):
                    self._start.update((e.at, e.seq, e.steps))
            elif e.event in wf.STATE_OF and e.step is not None:
                known = self._steps.getValue((e.step,)) if self._steps.containsKey((e.step,)) else None
                if known is None or (e.at, e.seq) > (known[0], known[1]):
                    self._steps.updateValue((e.step,), (e.at, e.seq, e.event, e.result, e.elapsed, e.requires_approval, e.error))
        self._forget_at(latest // 1000 + int(self._keep.total_seconds() * 1000))
        if self._start.exists():
            for position, step in enumerate(self._start.get()[2] or [], 1):
                last = self._steps.getValue((step,)) if step is not None and self._steps.containsKey((step,)) else None
                event, result, elapsed, approval, error = last[2:] if last else [None] * 5
                done = event == "step_complete"
                yield Row(
                    run_id=key[0], step=step, position=position, state=wf.STATE_OF.get(event, "pending"), result=result if done else None,
                    elapsed=elapsed if done else None, requires_approval=approval if done else None, error=error if event == "step_error" else None,
                )

    def _forget_at(self, time: int) -> None:
        pending = [t[0] if isinstance(t, tuple) else t for t in self._handle.listTimers()]
        if not pending or time > max(pending):
            for t in pending:
                self._handle.deleteTimer(t)
            self._handle.registerTimer(time)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        self._start.clear()
        self._steps.clear()
        yield from ()

    def close(self) -> None:
        pass


def workflow_state_stream(
    spark: SparkSession, tables_dir: str, folder: str, late: dt.timedelta = dt.timedelta(days=180), keep: dt.timedelta = dt.timedelta(days=1)
) -> DataFrame:
    """Keep step states of every run up to date; returns the current states.

    Events count if they happened at most ``late`` before the newest one of earlier batches.
    A run's state is cleared once all events up to ``keep`` after its last one must have come.
    """
    updates = f"{folder}/updates"
    events = table_stream(spark, tables_dir, "workflow_events").withColumn("at", F.unix_micros("ts"))
    known = events.withWatermark("ts", f"{int(late.total_seconds())} seconds").groupBy("run_id")
    states = known.transformWithState(RunStates(keep), _OUT_SCHEMA, "Update", "EventTime")
    with rocksdb_state(spark):
        run_to_end(states.writeStream.foreachBatch(batch_writer(updates)).outputMode("update"), f"{folder}/_checkpoint")
    return current_states(spark, updates, _OUT_SCHEMA)


def current_states(spark: SparkSession, updates: str, schema: str) -> DataFrame:
    """Each run's rows from the latest batch that emitted the run."""
    batches = read_batches(spark, updates, schema + ", batch_id long")
    latest = F.max("batch_id").over(Window.partitionBy("run_id"))
    rows = batches.withColumn("_latest", latest).where(F.col("batch_id") == F.col("_latest"))
    return rows.drop("_latest", "batch_id")


def approvals_stream(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Apply approval decisions as they arrive; returns the approval state."""
    changes, updates = f"{folder}/changes", f"{folder}/approvals"
    decisions = table_stream(spark, tables_dir, "decisions").select("run_id", F.struct(*DECISIONS.fieldNames()).alias("decision"))
    events = table_stream(spark, tables_dir, "workflow_events").select("run_id", F.struct(*_STEP_FIELDS).alias("event"))

    def process(batch: DataFrame, batch_id: int) -> None:
        known = _history(batch, batch_id, changes)
        decided = known.where("decision is not null").select("decision.*").dropDuplicates(["seq"])
        approvals = wf.step_approval_state(decided, known.where("event is not null").select("event.*"))
        # A run without valid decisions has one row without a step, which replaces earlier ones.
        batch_writer(updates)(known.select("run_id").distinct().join(approvals, "run_id", "left"), batch_id)

    both = decisions.unionByName(events, allowMissingColumns=True)
    run_to_end(both.writeStream.foreachBatch(process), f"{folder}/_checkpoint")
    return current_states(spark, updates, _APPROVAL_SCHEMA).where("step is not null")
