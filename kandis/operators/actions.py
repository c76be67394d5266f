"""Action records: purchase orders, production runs and notifications.

Each operator turns a table of requests into one record per request together with
the ``action_executed`` activity text of agent ``System``.  Nothing is sent: the
records are meant for an outbox table that other systems pick up.  Record numbers
come from a fixed bijection of the request key, so a rerun or a retried task
writes the same numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.ids import hex_id
from kandis.functions.numbers import plain_number_text, thousands_text

SYSTEM_AGENT = "System"
DEFAULT_URGENCY = "standard"
DEFAULT_RUN_PRIORITY = "high"
DEFAULT_NOTICE_PRIORITY = "normal"


def purchase_orders(requests: DataFrame) -> DataFrame:
    """Purchase order records for requests (request_id, material, quantity, unit,
    supplier, urgency); a missing urgency is 'standard'."""
    po = F.concat(F.lit("PO-"), hex_id(F.col("request_id")))
    urgency = F.coalesce(F.col("urgency"), F.lit(DEFAULT_URGENCY))
    return requests.select(
        "request_id",
        po.alias("po_number"),
        "material",
        "quantity",
        "unit",
        "supplier",
        urgency.alias("urgency"),
    ).withColumn("detail", purchase_text())


def purchase_text() -> Column:
    """The activity text of a purchase order record; a missing supplier reads 'None'."""
    return F.concat(
        F.lit("📋 Purchase Order "), "po_number", F.lit(" created: "), thousands_text("quantity"), F.lit(" "),
        "unit", F.lit(" "), "material", F.lit(" from "), F.coalesce("supplier", F.lit("None")), F.lit(" ["), "urgency", F.lit("]"),
    )


def purchase_requests_from_alerts(alerts: DataFrame, materials: DataFrame) -> DataFrame:
    """One purchase request per reorder alert: the reorder quantity from the alerted
    material's supplier, 'critical' for CRITICAL alerts."""
    m = materials.select(F.col("id").alias("material_id"), "reorder_point", "unit")
    j = alerts.join(m, "material_id", "inner")
    return j.select(
        F.col("material_id").alias("request_id"),
        F.col("name").alias("material"),
        F.col("reorder_point").alias("quantity"),
        "unit",
        F.col("supplier_name").alias("supplier"),
        F.when(F.col("urgency") == "CRITICAL", "critical").otherwise(DEFAULT_URGENCY).alias("urgency"),
    )


def material_numbers(bom: DataFrame) -> DataFrame:
    """A small number (1, 2, ...) for each distinct BOM material, by name."""
    names = bom.select("material").distinct()
    return names.withColumn("material_no", F.row_number().over(Window.orderBy("material")))


def shortfall_purchase_orders(availability: DataFrame, suppliers: DataFrame, bom: DataFrame) -> DataFrame:
    """Purchase order records for every insufficient material of every request.

    ``availability`` rows carry request_id, material (BOM name), material_id,
    stock_name, unit, supplier_id, sufficient and shortfall.  The order number is
    derived from (request_id, BOM material), so it is stable and unique per pair.
    """
    short = availability.where(~F.col("sufficient"))
    short = short.join(F.broadcast(material_numbers(bom)), "material", "inner")
    s = suppliers.select(F.col("id").alias("_sid"), F.col("name").alias("supplier"))
    j = short.join(s, short["supplier_id"] == s["_sid"], "left")
    key = F.col("request_id") * 32 + F.col("material_no")
    return j.select(
        "request_id",
        "material_id",
        F.concat(F.lit("PO-"), hex_id(key)).alias("po_number"),
        F.col("stock_name").alias("material"),
        F.col("shortfall").alias("quantity"),
        "unit",
        "supplier",
        F.lit(DEFAULT_URGENCY).alias("urgency"),
    )


def scheduled_production(runs: DataFrame) -> DataFrame:
    """Production run records for requests (request_id, product_name, quantity,
    line_name, start_date, end_date, priority); a missing priority is 'high'."""
    number = F.concat(F.lit("PROD-"), hex_id(F.col("request_id")))
    priority = F.coalesce(F.col("priority"), F.lit(DEFAULT_RUN_PRIORITY))
    detail = F.concat(
        F.lit("🏭 Production Order "), number, F.lit(": "), thousands_text("quantity"), F.lit(" × "),
        F.col("product_name"), F.lit(" on "), F.col("line_name"), F.lit(" ("),
        F.date_format("start_date", "yyyy-MM-dd"), F.lit(" → "), F.date_format("end_date", "yyyy-MM-dd"),
        F.lit(") ["), priority, F.lit("]"),
    )
    return runs.select(
        "request_id",
        number.alias("order_number"),
        "product_name",
        "quantity",
        "line_name",
        "start_date",
        "end_date",
        priority.alias("priority"),
        detail.alias("detail"),
    )


def runs_from_verdicts(
    verdicts: DataFrame, requests: DataFrame, products: DataFrame, lines: DataFrame, as_of: Column
) -> DataFrame:
    """Production run requests for GO verdicts on the lowest-id running line of the
    request's type, from ``as_of`` to the finish date."""
    go = verdicts.where(F.col("verdict") == "GO").select("request_id", "product_id", "finish_date")
    r = requests.select("request_id", "quantity", "line_type")
    first_line = (
        lines.where(F.col("status") == "running")
        .groupBy(F.col("type").alias("line_type"))
        .agg(F.min_by("name", "id").alias("line_name"))
    )
    p = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    j = go.join(r, "request_id", "inner").join(first_line, "line_type", "inner").join(p, "product_id", "inner")
    return j.select(
        "request_id",
        "product_name",
        "quantity",
        "line_name",
        as_of.alias("start_date"),
        F.col("finish_date").alias("end_date"),
        F.lit(None).cast("string").alias("priority"),
    )


def notification_outbox(overview: DataFrame, health: DataFrame) -> DataFrame:
    """Notifications to the quality team for every line with recent issues."""
    h = health.where(F.col("has_issues")).select("line_id", "health")
    j = h.join(overview.select("line_id", "line_name", "warnings", "criticals"), "line_id", "inner")
    subject = F.concat(F.lit("Line health: "), F.col("line_name"))
    message = F.concat(
        F.col("line_name"), F.lit(" is "), F.col("health"), F.lit(": "), F.col("criticals").cast("string"),
        F.lit(" critical and "), F.col("warnings").cast("string"), F.lit(" warning readings"),
    )
    priority = F.when(F.col("health") == "critical", "high").otherwise(DEFAULT_NOTICE_PRIORITY)
    detail = F.concat(
        F.lit('📧 Notification sent to quality-team: "'), subject, F.lit('" ['), priority, F.lit("]")
    )
    return j.select(
        F.col("line_id").alias("request_id"),
        F.lit("quality-team").alias("recipient"),
        subject.alias("subject"),
        message.alias("message"),
        priority.alias("priority"),
        detail.alias("detail"),
    )


def with_record_key(records: DataFrame) -> DataFrame:
    """Records with a ``record_key`` made of all their values: a changed alert is a new record."""
    return records.withColumn("record_key", F.sha2(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}), 256))


def action_events(records: DataFrame, ts: Column) -> DataFrame:
    """Activity-log rows (action_executed by System) for keyed action records with ``detail``.

    ``data`` holds the whole record.
    """
    payload = [x for c in records.columns if c not in ("detail", "record_key") for x in (F.lit(c), F.col(c).cast("string"))]
    return records.select(
        "record_key",
        F.lit(None).cast("long").alias("seq"),
        ts.alias("ts"),
        F.lit("action_executed").alias("event_type"),
        F.lit(SYSTEM_AGENT).alias("agent"),
        "detail",
        F.lit(None).cast("double").alias("elapsed"),
        F.create_map(*payload).alias("data"),
        F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")), "HH:mm:ss").alias("time_str"),
    )


#: The action that each kind of record stands for, and its payload: name and column.
ACTION_PAYLOADS = {
    "purchase_order": {x: x for x in ("po_number", "material", "quantity", "unit", "supplier", "urgency")},
    "schedule_production": {
        "order_id": "order_number", "product": "product_name", "quantity": "quantity", "line": "line_name",
        "start": "start_date", "end": "end_date", "priority": "priority",
    },
    "send_notification": {x: x for x in ("recipient", "subject", "message", "priority")},
}


def feed_of_actions(records: DataFrame, source: str, action: str, ts: Column) -> DataFrame:
    """Rows of the shared activity feed for action records with their ``detail``."""
    payload = [F.lit("action"), F.lit(action)]
    for name, column in ACTION_PAYLOADS[action].items():
        number = records.schema[column].dataType.typeName() == "double"
        payload += [F.lit(name), plain_number_text(column) if number else F.col(column).cast("string")]
    material = F.col("material_id") if "material_id" in records.columns else F.lit(None)
    return records.select(
        F.lit(source).alias("source"), F.col("request_id").alias("record_id"), material.cast("long").alias("material_id"),
        ts.alias("ts"), F.lit("action_executed").alias("event_type"), F.lit(SYSTEM_AGENT).alias("agent"), "detail",
        F.lit(None).cast("double").alias("elapsed"), F.create_map(*payload).alias("data"),
    )


def feed_of_agents(log: DataFrame) -> DataFrame:
    """Rows of the shared activity feed for the agents' activity log."""
    return log.select(
        F.lit("agents").alias("source"), F.col("seq").alias("record_id"), F.lit(None).cast("long").alias("material_id"),
        "ts", "event_type", "agent", "detail", "elapsed", "data",
    )
