"""Agent activity: the typed activity log, recent events, agent states, event kinds,
tool-call and agent-run events, and chat messages assembled from text deltas.

Events carry the producer's ``seq``; a row delivered twice is an identical copy, so
aggregates that pick one event (latest, earliest) need no de-duplication, while
anything that counts or lists events removes the copies first.  Order is always
``(timestamp, seq)``, never arrival order.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.numbers import exact, half_up
from kandis.functions.times import epoch_to_timestamp, utc_clock
from kandis.storage import materialize

STATUS_EVENTS = ["agent_start", "agent_end", "error"]

# Action kinds by the first phrase found (case-sensitive) in an executed action's text.
ACTION_KINDS = [
    ("Purchase Order", "purchase_order"),
    ("Production Order", "production_order"),
    ("Notification", "notification"),
]
# Agent families by the first name part found (case-sensitive) in the agent name.
AGENT_FAMILIES = [("Demand", "demand"), ("Quality", "quality"), ("Supply", "supply")]

TEXT_DELTA = "TEXT_MESSAGE_CONTENT"


def unique_events(events: DataFrame) -> DataFrame:
    """One row per seq (repeated deliveries are identical)."""
    return events.dropDuplicates(["seq"])


def activity_log_rows(events: DataFrame) -> DataFrame:
    """Typed log rows: the epoch timestamp as a UTC timestamp and its 'HH:mm:ss' clock."""
    return events.select(
        "seq",
        epoch_to_timestamp("timestamp").alias("ts"),
        "event_type",
        "agent",
        "detail",
        "elapsed",
        "data",
        utc_clock("timestamp").alias("time_str"),
    )


def recent_events(events: DataFrame, n: int = 50, retain: int = 200) -> DataFrame:
    """The last ``min(n, retain)`` events by (timestamp, seq), oldest first.

    ``n = 0`` returns all ``retain`` retained events.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    k = retain if n == 0 else min(n, retain)
    cols = ["seq", "timestamp", "event_type", "agent", "detail", "elapsed"]
    # Pick the newest k distinct events on the narrow (seq, timestamp) pairs, then
    # fetch only their details; the event texts never go through the shuffle.
    keys = (
        events.select("seq", "timestamp").dropDuplicates(["seq"])
        .orderBy(F.desc("timestamp"), F.desc("seq")).limit(k).select("seq")
    )
    newest = unique_events(events.select(*cols).join(keys, "seq", "left_semi"))
    ranked = newest.withColumn("position", F.row_number().over(Window.orderBy("timestamp", "seq")))
    return ranked.select("position", *cols)


def events_since(events: DataFrame, since_epoch: float) -> DataFrame:
    """Distinct events at or after ``since_epoch`` (epoch seconds)."""
    return unique_events(events.where(F.col("timestamp") >= F.lit(float(since_epoch))))


def agent_status(events: DataFrame, as_of: float, idle_after: float = 5.0) -> DataFrame:
    """Each agent's state at ``as_of``: working, error, done (within ``idle_after``
    seconds of an end) or idle.  Only status events at or before ``as_of`` count."""
    is_status = F.col("event_type").isin(STATUS_EVENTS) & (F.col("timestamp") <= F.lit(float(as_of)))
    last = events.groupBy("agent").agg(
        F.max_by(
            F.struct("event_type", "timestamp"), F.when(is_status, F.struct("timestamp", "seq"))
        ).alias("_last")
    )
    kind, ts = F.col("_last.event_type"), F.col("_last.timestamp")
    status = (
        F.when(kind == "agent_start", "working")
        .when(kind == "error", "error")
        .when((kind == "agent_end") & (F.lit(float(as_of)) - ts < idle_after), "done")
        .otherwise("idle")
    )
    return last.select("agent", status.alias("status"), ts.alias("status_ts"))


def _first_contains(col: Column, table: list[tuple[str, str]]) -> Column:
    expr = None
    for needle, label in table:
        expr = (F.when if expr is None else expr.when)(col.contains(needle), label)
    return expr


def classify_events(events: DataFrame) -> DataFrame:
    """Kind of each executed action and family of each event's agent."""
    e = unique_events(events.select("seq", "event_type", "agent", "detail"))
    kind = F.when(
        (F.col("event_type") == "action_executed") & F.col("detail").isNotNull(),
        _first_contains(F.col("detail"), ACTION_KINDS).otherwise("other"),
    )
    family = (
        _first_contains(F.col("agent"), AGENT_FAMILIES)
        .when(F.col("agent") == "System", "system")
        .otherwise("other")
    )
    return e.select("seq", "event_type", "agent", kind.alias("action_kind"), family.alias("family"))


def _cut(col: Column, n: int) -> Column:
    return F.substring(col, 1, n)


def tool_call_events(calls: DataFrame) -> DataFrame:
    """Two activity events per tracked tool call: the call and its result or error.

    ``calls`` has call_id, agent, tool, args (array of text), kwargs (array of
    name/value structs), started_at, ended_at, elapsed, result and error.  The call
    text joins each argument cut to 60 characters and each keyword argument
    ``name=value`` with the value cut to 40 (null values skipped), cut to 120.
    """
    args = F.transform(F.coalesce("args", F.array().cast("array<string>")), lambda a: _cut(a, 60))
    kwargs = F.transform(
        F.filter(F.coalesce("kwargs", F.array().cast("array<struct<name:string,value:string>>")), lambda kv: kv["value"].isNotNull()),
        lambda kv: F.concat(kv["name"], F.lit("="), _cut(kv["value"], 40)),
    )
    arg_text = _cut(F.array_join(F.concat(args, kwargs), ", "), 120)
    call_detail = F.concat(F.lit("🔧 "), F.col("tool"), F.lit("("), arg_text, F.lit(")"))
    result = F.coalesce(F.col("result"), F.lit("None"))
    result_text = F.when(F.length(result) > 100, F.concat(_cut(result, 100), F.lit("…"))).otherwise(result)
    failed = F.col("error").isNotNull()
    end_type = F.when(failed, "error").otherwise("tool_result")
    end_detail = F.when(failed, F.concat(F.lit("❌ "), F.col("tool"), F.lit(" failed: "), F.col("error"))).otherwise(
        F.concat(F.lit("✅ "), F.col("tool"), F.lit(" → "), result_text)
    )
    pair = F.array(
        F.struct(
            F.lit(1).alias("step"), F.col("started_at").alias("ts"), F.lit("tool_call").alias("event_type"),
            call_detail.alias("detail"), F.lit(None).cast("double").alias("elapsed"),
        ),
        F.struct(
            F.lit(2).alias("step"), F.col("ended_at").alias("ts"), end_type.alias("event_type"),
            end_detail.alias("detail"), half_up("elapsed", 2).alias("elapsed"),
        ),
    )
    return calls.select("call_id", "agent", F.inline(pair)).select(
        "call_id", "step", "ts", "event_type", "agent", "detail", "elapsed"
    )


def agent_run_events(runs: DataFrame) -> DataFrame:
    """Two activity events per specialist agent run: the start and the end or error.

    ``runs`` has run_id, agent, query, started_at, ended_at, elapsed and error.
    """
    failed = F.col("error").isNotNull()
    seconds = F.when(
        F.col("elapsed").isNull(), F.lit("None")
    ).otherwise(F.format_string("%.1f", half_up("elapsed", 1)))
    end_detail = F.when(failed, F.col("error")).otherwise(
        F.when(F.col("elapsed").isNull(), F.lit("Completed in None")).otherwise(
            F.concat(F.lit("Completed in "), seconds, F.lit("s"))
        )
    )
    pair = F.array(
        F.struct(
            F.lit(1).alias("step"), F.col("started_at").alias("ts"), F.lit("agent_start").alias("event_type"),
            _cut(F.coalesce("query", F.lit("")), 150).alias("detail"), F.lit(None).cast("double").alias("elapsed"),
        ),
        F.struct(
            F.lit(2).alias("step"), F.col("ended_at").alias("ts"),
            F.when(failed, "error").otherwise("agent_end").alias("event_type"),
            end_detail.alias("detail"), F.col("elapsed").alias("elapsed"),
        ),
    )
    return runs.select("run_id", "agent", F.inline(pair)).select(
        "run_id", "step", "ts", "event_type", "agent", "detail", "elapsed"
    )


def assemble_messages(deltas: DataFrame) -> DataFrame:
    """One chat message per response from its non-empty text deltas in seq order.

    ``deltas`` has response_id, seq, type and delta; equal seq values are ordered by
    delta text and deltas without a seq come first.  Responses without text are
    dropped.
    """
    text = deltas.where(
        (F.col("type") == TEXT_DELTA) & F.col("delta").isNotNull() & (F.col("delta") != "")
    )
    return text.groupBy("response_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seq", "delta"))), lambda x: x["delta"]), ""
        ).alias("message"),
        F.count(F.lit(1)).alias("deltas"),
    )


TOOL_FAILURE = "❌"


def _events_in_runs(events: DataFrame, **columns: Column) -> DataFrame:
    """Every event with the start (``run``: timestamp, seq) of its agent's run, and ``columns``.

    A run is an ``agent_start`` and the agent's events up to its next one, by time, then seq.
    The latest start is sought within an agent's clock hour first, and hours hand theirs on,
    so a busy agent's history never lies in one task.
    """
    failed = (F.col("event_type") == "error") & F.coalesce(F.col("detail").startswith(TOOL_FAILURE), F.lit(False))
    start = F.when(F.col("event_type") == "agent_start", F.struct("timestamp", "seq"))
    narrow = unique_events(events.select(
        "seq", "agent", "timestamp", "event_type", "elapsed", failed.alias("failed"), *[c.alias(name) for name, c in columns.items()],
    )).withColumns({"hour": F.floor(F.col("timestamp") / 3600), "start": start})
    hours = narrow.groupBy("agent", "hour").agg(F.max("start").alias("last"))
    before = Window.partitionBy("agent").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    handed = hours.select(F.col("agent").alias("_agent"), F.col("hour").alias("_hour"), F.max("last").over(before).alias("handed"))
    own = F.max("start").over(Window.partitionBy("agent", "hour").orderBy("timestamp", "seq"))
    return narrow.withColumn("own", own).join(
        handed, F.col("agent").eqNullSafe(F.col("_agent")) & (F.col("hour") == F.col("_hour"))
    ).withColumn("run", F.coalesce("own", "handed")).where("run is not null")


def _outcome(last: Column) -> Column:
    """How a run ended, from its last event's ``event_type`` and whether a tool ``failed``."""
    return F.when(last["event_type"] == "agent_end", "complete").when((last["event_type"] == "error") & ~last["failed"], "error").otherwise("running")


def agent_run_traces(events: DataFrame) -> DataFrame:
    """Every agent run with its question, outcome, time, and the tool calls within it."""
    in_runs = _events_in_runs(events, question=F.when(F.col("event_type") == "agent_start", F.col("detail")))
    timed = F.col("failed") | (F.col("event_type") == "tool_result")
    runs = in_runs.groupBy("run", "agent").agg(
        F.max("question").alias("question"),
        F.max_by(F.struct("event_type", "failed", "elapsed"), F.struct("timestamp", "seq")).alias("last"),
        F.count_if(F.col("event_type") == "tool_call").alias("tool_calls"), F.count_if("failed").alias("tool_failures"),
        F.sum(F.when(timed, exact("elapsed"))).cast("double").alias("tool_seconds"),
    )
    return runs.withColumn("outcome", _outcome(F.col("last"))).select(
        F.col("run.seq").alias("run_id"), "agent", epoch_to_timestamp("run.timestamp").alias("started_at"), "question", "outcome",
        F.when(F.col("outcome") != "running", F.col("last.elapsed")).alias("elapsed"), "tool_calls", "tool_failures",
        F.coalesce("tool_seconds", F.lit(0.0)).alias("tool_seconds"),
    )


def failure_sequences(events: DataFrame, share: float = 0.01, least: int = 10) -> DataFrame:
    """Sequences of tool calls that many agent runs contain, and how often such runs fail.

    A run contains a sequence if it calls these tools in this order, with or without others in
    between.  Sequences of at least ``share`` of all runs, and of ``least`` runs, are mined
    from the runs' tools; then they are looked up in every different list of tools.
    """
    tool = F.regexp_extract("detail", r"🔧 ([^(]*)\(", 1)
    called = F.when((F.col("event_type") == "tool_call") & F.col("detail").rlike(r"🔧 [^(]*\("), tool)
    at = F.struct("timestamp", "seq")
    runs = materialize(events.sparkSession, _events_in_runs(events, tool=called).groupBy("run", "agent").agg(
        F.max_by(F.struct("event_type", "failed"), at).alias("last"),
        F.array_sort(F.collect_list(F.when(F.col("tool").isNotNull(), F.struct(at.alias("at"), "tool"))))["tool"].alias("tools"),
    ).select("tools", (_outcome(F.col("last")) == "error").alias("failed")))
    n, longest = runs.agg(F.count("*"), F.max(F.size("tools"))).first()
    enough = max(least, math.ceil(n * share))
    # Half a run less, so that rounding can't ask for one more.
    mined = PrefixSpan(minSupport=min(1.0, (enough - 0.5) / max(n, 1)), maxPatternLength=max(longest or 0, 1)).findFrequentSequentialPatterns(
        runs.select(F.transform("tools", lambda t: F.array(t)).alias("sequence"))
    )
    sequences = mined.select(F.flatten("sequence").alias("names")).withColumn("tool", F.col("names")[0])
    lists = runs.groupBy("tools").agg(F.count("*").alias("runs"), F.count_if("failed").alias("failed_runs"))
    found = F.aggregate("tools", F.lit(0), lambda k, t: k + F.when(F.get("names", k) == t, 1).otherwise(0)) == F.size("names")
    return (
        lists.withColumn("tool", F.explode(F.array_distinct("tools"))).join(sequences, "tool").where(found)
        .groupBy("names").agg(F.sum("runs").alias("runs"), F.sum("failed_runs").alias("failed_runs")).where(F.col("runs") >= enough)
        .select(F.array_join("names", " > ").alias("sequence"), F.size("names").alias("length"), "runs", "failed_runs", (F.col("failed_runs") / F.col("runs")).alias("failure_rate"))
    )
