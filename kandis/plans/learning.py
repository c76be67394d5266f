"""Learning jobs: the reading-status classifier and the monthly demand forecast.

The classifier learns from readings before March 2026 and predicts March; the
forecast covers the twelve months after the reporting month 2026-03.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kandis.operators import learn
from kandis.sources.tables import Tables

STATUS_SPLIT = "2026-03-01 00:00:00"
FORECAST_FROM = "2026-03"
FORECAST_MONTHS = 12


def run_reading_status_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return learn.reading_status_model(t.quality_metrics, t.production_lines, STATUS_SPLIT)


def run_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return learn.demand_forecast(t.sales_history, t.products, FORECAST_FROM, FORECAST_MONTHS)
