"""Approximate and learned jobs: quantile ranks, the status classifier's held-out
accuracy and the demand forecast against a naive seasonal forecast."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from kandis.operators import learn, quality
from kandis.sources.tables import Tables


def test_quantiles_are_stored_values_near_the_exact_rank(spark, sf001):
    t = Tables(spark, sf001)
    got = quality.reading_quantiles(t.quality_metrics).toPandas().set_index("line_id")
    q = t.quality_metrics.select("line_id", "temperature_c", "defect_rate_pct").toPandas()
    for line, grp in q.groupby("line_id"):
        n = len(grp)
        for col, name, p in [("temperature_c", "temp_p50", 0.5), ("temperature_c", "temp_p95", 0.95),
                             ("defect_rate_pct", "defect_p50", 0.5), ("defect_rate_pct", "defect_p95", 0.95)]:
            values = sorted(grp[col])
            v = got.loc[line, name]
            assert v in set(values)
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (line, name)
        assert got.loc[line, "readings"] == n


def test_status_classifier_held_out_accuracy(spark, sf001):
    t = Tables(spark, sf001)
    pred = learn.reading_status_model(t.quality_metrics, t.production_lines)
    j = pred.join(t.quality_metrics.select("id", "status"), "id").toPandas()
    assert len(j) > 0
    assert (j.predicted_status == j.status).mean() >= 0.97
    for label in ["warning", "critical"]:
        rows = j[j.status == label]
        assert (rows.predicted_status == label).mean() >= 0.6


def test_demand_forecast_beats_naive_on_held_out_year(spark, sf001):
    t = Tables(spark, sf001)
    fc = learn.demand_forecast(t.sales_history, t.products, "2025-03", 12).toPandas()
    actual = (
        t.sales_history.dropDuplicates(["id"])
        .where((F.col("date") >= "2025-04-01") & (F.col("date") < "2026-04-01"))
        .groupBy("product_id", F.date_format("date", "yyyy-MM").alias("month"))
        .agg(F.sum("quantity").alias("q"))
        .toPandas()
    )
    naive = (
        t.sales_history.dropDuplicates(["id"])
        .where((F.col("date") >= "2024-04-01") & (F.col("date") < "2025-04-01"))
        .groupBy("product_id", F.date_format(F.add_months("date", 12), "yyyy-MM").alias("month"))
        .agg(F.sum("quantity").alias("n"))
        .toPandas()
    )
    m = fc.merge(actual, on=["product_id", "month"], how="left").merge(naive, on=["product_id", "month"], how="left")
    m = m.fillna({"q": 0.0, "n": 0.0})
    model_err = (m.forecast_quantity - m.q).abs().sum()
    naive_err = (m.n - m.q).abs().sum()
    assert len(fc) == 12 * fc.product_id.nunique()
    assert model_err <= naive_err, (model_err, naive_err)
    assert isinstance(m, pd.DataFrame)
