"""Properties: results do not depend on how the input is partitioned, monthly
totals add up to the whole, and a batch of requests gives the same answers as the
requests one at a time."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import spark_rows, _key
from kandis.operators import dashboard, sales, supply
from kandis.sources.tables import Tables


def _rows(df):
    return sorted(spark_rows(df)[1], key=_key)


def test_results_survive_repartitioning(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = t.sales_history.repartition(13, "channel")
    assert _rows(sales.top_products(shuffled, t.products, "2025-01-01", "2025-12-31")) == _rows(
        sales.top_products(t.sales_history, t.products, "2025-01-01", "2025-12-31")
    )
    assert _rows(dashboard.sales_trend(shuffled)) == _rows(dashboard.sales_trend(t.sales_history))


def test_monthly_volumes_add_up_to_the_total(spark, sf001):
    t = Tables(spark, sf001)
    volume = sales.product_monthly_volume(t.sales_history).agg(F.sum("total_quantity")).collect()[0][0]
    total = t.sales_history.dropDuplicates(["id"]).agg(F.sum("quantity")).collect()[0][0]
    assert volume == total


def test_batch_of_requests_equals_single_requests(spark, sf001):
    t = Tables(spark, sf001)
    bom = supply.bom_frame(spark)
    requests = t.production_requests.orderBy("request_id").limit(12)
    batch = _rows(supply.material_verdict(requests, t.products, t.raw_materials, bom))
    single = []
    for rid in [r.request_id for r in requests.select("request_id").collect()]:
        one = t.production_requests.where(F.col("request_id") == rid)
        single += spark_rows(supply.material_verdict(one, t.products, t.raw_materials, bom))[1]
    assert batch == sorted(single, key=_key)


def test_headline_alert_count_equals_alert_rows_when_every_supplier_exists(spark, sf001):
    t = Tables(spark, sf001)
    with_supplier = t.raw_materials.join(t.suppliers.select(F.col("id").alias("supplier_id")), "supplier_id", "left_semi")
    alerts = supply.reorder_alerts(with_supplier, t.suppliers).count()
    assert dashboard.kpi_inventory_alerts(with_supplier).collect()[0].inventory_alerts == alerts
