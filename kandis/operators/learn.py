"""Learned models: a reading-status classifier and a monthly demand forecast.

The status classifier is a Spark ML random forest trained on the sensors' own
verdicts, with features relative to each line type's normal operating point.  The
demand forecast fits one small seasonal-trend regression per product on its
monthly totals; Spark aggregates the sales first, so each product's series is at
most a few dozen points however many sales it has, and the fits run in parallel
with ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kandis.functions.times import ntz
from kandis.operators.sales import unique_sales

# The per-product fit runs in Python workers that may not have this package on
# their path, so it is shipped by value and uses only the names defined here.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATUS_LABELS = ["ok", "warning", "critical"]
# Line types with their own feature value; any other type shares the last one.
LINE_TYPES = ["chocolate", "gummy", "marzipan", "packaging"]
_FEATURES = ["temp_dev", "humidity_dev", "weight_deviation_pct", "defect_rate_pct", "viscosity_f", "type_idx"]


def _labelled(readings: DataFrame, lines: DataFrame) -> DataFrame:
    lt = lines.select(F.col("id").alias("line_id"), F.col("type").alias("line_type"))
    r = readings.where(F.col("status").isin(STATUS_LABELS)).join(lt, "line_id", "inner")
    label = F.when(F.col("status") == "ok", 0.0).when(F.col("status") == "warning", 1.0).otherwise(2.0)
    return r.withColumn("label", label)


def _type_index() -> F.Column:
    expr = None
    for i, name in enumerate(LINE_TYPES):
        expr = (F.when if expr is None else expr.when)(F.col("line_type") == name, float(i))
    return expr.otherwise(float(len(LINE_TYPES)))


def _with_features(df: DataFrame, centers: DataFrame) -> DataFrame:
    j = df.join(F.broadcast(centers), "line_type", "left")
    return j.select(
        "*",
        _type_index().alias("type_idx"),
        F.abs(F.col("temperature_c") - F.col("_t_center")).alias("temp_dev"),
        F.abs(F.col("humidity_pct") - F.col("_h_center")).alias("humidity_dev"),
        F.coalesce(F.col("viscosity"), F.lit(-1.0)).alias("viscosity_f"),
    )


def reading_status_model(
    readings: DataFrame, lines: DataFrame, split: str | dt.datetime = "2026-03-01 00:00:00", seed: int = 7
) -> DataFrame:
    """Train on readings before ``split`` and predict the status of every labelled
    reading at or after it: (id, predicted_status).

    Labels are the stored statuses exactly 'ok', 'warning' and 'critical'; other
    spellings and readings of unknown lines are left out.  Features are distances
    from the line type's median temperature and humidity, weight deviation,
    defect rate, viscosity and the line type; classes are weighted so the rare
    warning and critical readings count as much as ok ones.
    """
    data = _labelled(readings, lines)
    cut = ntz(split)
    train = data.where(F.col("timestamp") < cut)
    test = data.where(F.col("timestamp") >= cut)
    centers = train.groupBy("line_type").agg(
        F.percentile_approx("temperature_c", 0.5).alias("_t_center"),
        F.percentile_approx("humidity_pct", 0.5).alias("_h_center"),
    )
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    weights = counts.select(
        "label", (F.sum("_n").over(Window.partitionBy()) / (3 * F.col("_n"))).alias("weight")
    )
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features", handleInvalid="keep")
    cols = ["id", "label", "weight", "features"]
    # The assembled training rows feed several passes of the tree learner.
    train_f = assemble.transform(
        _with_features(train, centers).join(F.broadcast(weights), "label", "inner")
    ).select(*cols).persist()
    test_f = assemble.transform(_with_features(test, centers))
    pipeline = Pipeline(
        stages=[
            RandomForestClassifier(
                labelCol="label", featuresCol="features", weightCol="weight", numTrees=20, maxDepth=8,
                maxBins=64, seed=seed,
            ),
        ]
    )
    model = pipeline.fit(train_f)
    pred = model.transform(test_f)
    train_f.unpersist()
    label_of = F.when(F.col("prediction") == 0.0, "ok").when(F.col("prediction") == 1.0, "warning").otherwise("critical")
    return pred.select("id", label_of.alias("predicted_status"))


_FORECAST_SCHEMA = "product_id long, month string, forecast_quantity double, fitted_months int"


def _fit_product(pdf: pd.DataFrame) -> pd.DataFrame:
    """Seasonal-trend fit of one product's monthly quantities.

    log1p(quantity) = level + trend * t + month effect, solved by ridge-regularised
    least squares; months without sales count as 0.  With fewer than 12 months of
    history the forecast is the mean monthly quantity.
    """
    pid = int(pdf["product_id"].iloc[0])
    horizon = [str(m) for m in pdf["_horizon"].iloc[0]]
    first = pd.Period(pdf["month"].min(), freq="M")
    last = pd.Period(pdf["_last_month"].iloc[0], freq="M")
    months = pd.period_range(first, last, freq="M")
    series = pd.Series(0.0, index=months.astype(str))
    for m, q in zip(pdf["month"], pdf["quantity"]):
        series[m] = max(float(q), 0.0)
    n = len(series)
    if n < 12:
        values = np.full(len(horizon), float(series.mean()))
    else:
        t = np.arange(n, dtype=float)
        moy = np.array([p.month for p in months]) - 1

        def design(tt: np.ndarray, mm: np.ndarray) -> np.ndarray:
            x = np.zeros((len(tt), 14))
            x[:, 0] = 1.0
            x[:, 1] = tt / 12.0
            x[np.arange(len(tt)), 2 + mm] = 1.0
            return x

        x = design(t, moy)
        y = np.log1p(series.to_numpy())
        ridge = np.eye(14) * 0.5
        ridge[0, 0] = 0.0
        coef = np.linalg.solve(x.T @ x + ridge, x.T @ y)
        h_periods = [pd.Period(m, freq="M") for m in horizon]
        th = np.array([(p - first).n for p in h_periods], dtype=float)
        mh = np.array([p.month for p in h_periods]) - 1
        values = np.expm1(design(th, mh) @ coef).clip(min=0.0)
    return pd.DataFrame(
        {"product_id": pid, "month": horizon, "forecast_quantity": values, "fitted_months": n}
    )


def demand_forecast(
    sales: DataFrame, products: DataFrame, last_month: str, horizon_months: int = 12
) -> DataFrame:
    """Monthly quantity forecast per product for the ``horizon_months`` after
    ``last_month`` ('YYYY-MM'), from its monthly history up to ``last_month``."""
    end = pd.Period(last_month, freq="M")
    horizon = [str(end + k) for k in range(1, horizon_months + 1)]
    end_date = (end + 1).to_timestamp().date()
    s = unique_sales(sales.where(F.col("date") < F.lit(end_date)).select("id", "product_id", "date", "quantity"))
    monthly = s.groupBy("product_id", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("quantity").alias("quantity")
    )
    known = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    monthly = monthly.join(known.select("product_id"), "product_id", "left_semi").withColumn(
        "_horizon", F.array(*[F.lit(m) for m in horizon])
    ).withColumn("_last_month", F.lit(last_month))
    fc = monthly.groupBy("product_id").applyInPandas(_fit_product, _FORECAST_SCHEMA)
    return fc.join(known, "product_id", "inner").select(
        "product_id", "product_name", "month", "forecast_quantity", "fitted_months"
    )
