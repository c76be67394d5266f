"""Sales jobs with the demand planners' standard questions.

The planners look at the 2025 business year, the Easter bunny range ('osterhase'),
whole-milk chocolate ('vollmilch') in the spring months and the seasonal range
('Saisonware') for the coming Easter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.functions.duckdb_sql import UNIQUE_SALES, dec, match, match_expr, mean_hu, ratio_hu, sum_hu
from kandis.operators import easter, revenue
from kandis.operators import sales as ops
from kandis.sources.tables import Tables
from kandis.storage import job_folder

YEAR_START, YEAR_END = "2025-01-01", "2025-12-31"
LOOKUP_PHRASE = "osterhase"
LOOKUP_LIMIT = 100
GROWTH_PHRASE = "vollmilch"
SEASON_CATEGORY, SEASON = "Saisonware", "easter"
TARGET_YEAR, DEFAULT_GROWTH = 2027, 1.06
TOP_K = 10


def run_sales_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.sales_history_lookup(
        t.sales_history, t.products, LOOKUP_PHRASE, YEAR_START, YEAR_END, None, LOOKUP_LIMIT
    )


def run_sales_history_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sales_history_totals(run_sales_history_lookup(spark, tables_dir))


def run_sales_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sales of the business year for every product phrase that requests use."""
    t = Tables(spark, tables_dir)
    phrases = t.production_requests.select(F.col("product_name").alias("phrase"))
    return ops.sales_period_totals(phrases, t.sales_history, t.products, YEAR_START, YEAR_END)


def run_revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why the business year's revenue differs from the year before, per channel and region."""
    return revenue.revenue_bridge(Tables(spark, tables_dir).sales_history, int(YEAR_END[:4]))


def run_easter_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next Easter's sales per product and week; writes how well last Easter would have been met."""
    t = Tables(spark, tables_dir)
    easter.backtest(t.sales_history, t.products, SEASON_CATEGORY, TARGET_YEAR - 1, DEFAULT_GROWTH).write.mode("overwrite").parquet(
        job_folder(spark, "easter_projection", tables_dir) + "/backtest"
    )
    return easter.easter_projection(t.sales_history, t.products, SEASON_CATEGORY, TARGET_YEAR, DEFAULT_GROWTH)


def run_monthly_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.monthly_sales_summary(t.sales_history, t.products, LOOKUP_PHRASE, 2025)


def run_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.year_over_year(t.sales_history, t.products, GROWTH_PHRASE, 1, 4)


def run_yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.yoy_growth(t.sales_history, t.products, GROWTH_PHRASE, 1, 12)


def run_seasonal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.seasonal_history(t.sales_history, t.products, SEASON_CATEGORY, SEASON)


def run_seasonal_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.seasonal_projection(
        t.sales_history, t.products, SEASON_CATEGORY, SEASON, TARGET_YEAR, DEFAULT_GROWTH
    )


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ops.top_products(t.sales_history, t.products, YEAR_START, YEAR_END, TOP_K)


def run_product_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.product_monthly_volume(Tables(spark, tables_dir).sales_history)


def run_channel_region_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.channel_region_mix(Tables(spark, tables_dir).sales_history, YEAR_START, YEAR_END)


def _matching_unique_sales(phrase: str, where: str) -> str:
    return f"""(SELECT DISTINCT s.*, p.name AS product_name
        FROM sales_history s JOIN products p ON s.product_id = p.id
        WHERE {where} AND {match('p.name', phrase)})"""


SALES_HISTORY_LOOKUP_SQL = f"""
SELECT id, CAST(row_number() OVER (ORDER BY date DESC, id) AS INTEGER) AS position,
       date, product_name, quantity, revenue, channel, region
FROM {_matching_unique_sales(LOOKUP_PHRASE, f"s.date BETWEEN DATE '{YEAR_START}' AND DATE '{YEAR_END}'")}
ORDER BY date DESC, id
LIMIT {LOOKUP_LIMIT}
"""

SALES_HISTORY_TOTALS_SQL = f"""
SELECT count(*) AS total_records_shown,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       coalesce({sum_hu('revenue', 2)}, 0.0) AS total_revenue
FROM ({SALES_HISTORY_LOOKUP_SQL}) lookup
"""

MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_hu('revenue', 2)} AS total_revenue,
       count(*) AS num_transactions,
       string_agg(DISTINCT channel, ',' ORDER BY channel) AS channels
FROM {_matching_unique_sales(LOOKUP_PHRASE, "s.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'")}
GROUP BY 1 ORDER BY 1
"""

YEAR_OVER_YEAR_SQL = f"""
SELECT lpad(CAST(year(date) AS VARCHAR), 4, '0') AS year,
       lpad(CAST(month(date) AS VARCHAR), 2, '0') AS month,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_hu('revenue', 2)} AS total_revenue
FROM {_matching_unique_sales(GROWTH_PHRASE, "month(s.date) BETWEEN 1 AND 4")}
GROUP BY 1, 2 ORDER BY 1, 2
"""

YOY_GROWTH_SQL = f"""
WITH t AS (
  SELECT year(date) AS y, month(date) AS m, CAST(sum(quantity) AS BIGINT) AS q,
         sum(CAST(revenue AS DECIMAL(24,6))) AS r
  FROM {_matching_unique_sales(GROWTH_PHRASE, "month(s.date) BETWEEN 1 AND 12")}
  GROUP BY 1, 2
)
SELECT lpad(CAST(c.y AS VARCHAR), 4, '0') AS year, lpad(CAST(c.m AS VARCHAR), 2, '0') AS month,
       c.q AS total_quantity, CAST(round(c.r, 2) AS DOUBLE) AS total_revenue,
       p.q AS prev_quantity, CAST(p.r AS DOUBLE) AS prev_revenue,
       {ratio_hu('CAST(c.q - p.q AS DECIMAL(24,6)) * 100', 'CAST(p.q AS DECIMAL(24,6))', 1)} AS quantity_change_pct,
       {ratio_hu('(c.r - p.r) * 100', 'p.r', 1)} AS revenue_change_pct
FROM t c LEFT JOIN t p ON p.y = c.y - 1 AND p.m = c.m
ORDER BY c.y, c.m
"""

_SEASON_ROWS = f"""(SELECT DISTINCT s.*, p.name AS product_name
    FROM sales_history s JOIN products p ON s.product_id = p.id
    WHERE p.category = '{SEASON_CATEGORY}' AND month(s.date) IN (1, 2, 3, 4))"""

SEASONAL_HISTORY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, product_name,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       {sum_hu('revenue', 2)} AS total_revenue,
       {mean_hu('quantity', 0)} AS avg_daily_quantity
FROM {_SEASON_ROWS}
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

SEASONAL_PROJECTION_SQL = f"""
WITH q AS (
  SELECT year(date) AS y, CAST(month(date) AS INTEGER) AS m, product_name, CAST(sum(quantity) AS BIGINT) AS q
  FROM {_SEASON_ROWS} GROUP BY 1, 2, 3
), pm AS (
  SELECT product_name, m,
         sum(CASE WHEN y = {TARGET_YEAR - 1} THEN q END) AS ql,
         sum(CASE WHEN y = {TARGET_YEAR - 2} THEN q END) AS qb
  FROM q WHERE y IN ({TARGET_YEAR - 1}, {TARGET_YEAR - 2}) GROUP BY 1, 2
), g AS (
  SELECT product_name,
         sum(CASE WHEN ql IS NOT NULL AND qb IS NOT NULL THEN ql END) AS sl,
         sum(CASE WHEN ql IS NOT NULL AND qb IS NOT NULL THEN qb END) AS sb
  FROM pm GROUP BY 1
)
SELECT pm.product_name, pm.m AS month, CAST(pm.ql AS BIGINT) AS last_quantity,
       CASE WHEN g.sb > 0 THEN CAST(g.sl AS DOUBLE) / CAST(g.sb AS DOUBLE) ELSE {DEFAULT_GROWTH} END AS growth,
       CAST(pm.ql AS DOUBLE) * CASE WHEN g.sb > 0 THEN CAST(g.sl AS DOUBLE) / CAST(g.sb AS DOUBLE) ELSE {DEFAULT_GROWTH} END AS projected_quantity
FROM pm JOIN g USING (product_name)
WHERE pm.ql IS NOT NULL
ORDER BY 1, 2
"""

TOP_PRODUCTS_SQL = f"""
WITH t AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity, {sum_hu('revenue', 2)} AS total_revenue
  FROM {UNIQUE_SALES} s WHERE date BETWEEN DATE '{YEAR_START}' AND DATE '{YEAR_END}'
  GROUP BY 1
)
SELECT t.product_id, CAST(row_number() OVER (ORDER BY t.total_revenue DESC, t.product_id) AS INTEGER) AS position,
       p.name, p.category, t.total_quantity, t.total_revenue
FROM t JOIN products p ON p.id = t.product_id
ORDER BY t.total_revenue DESC, t.product_id
LIMIT {TOP_K}
"""

PRODUCT_MONTHLY_VOLUME_SQL = f"""
SELECT product_id, strftime(date, '%Y-%m') AS month, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(floor(sum(quantity) / 2000) AS BIGINT) AS bar
FROM {UNIQUE_SALES} s GROUP BY 1, 2
"""

CHANNEL_REGION_MIX_SQL = f"""
WITH c AS (
  SELECT grouping(channel, region) AS gid, channel, region,
         CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(CAST(revenue AS DECIMAL(24,6))) AS rev
  FROM {UNIQUE_SALES} s WHERE date BETWEEN DATE '{YEAR_START}' AND DATE '{YEAR_END}'
  GROUP BY CUBE (channel, region)
)
SELECT CASE gid WHEN 0 THEN 'channel_region' WHEN 1 THEN 'channel' WHEN 2 THEN 'region' ELSE 'total' END AS level,
       channel, region, total_quantity, CAST(round(rev, 2) AS DOUBLE) AS total_revenue,
       {ratio_hu('rev * 100', '(SELECT rev FROM c WHERE gid = 3)', 2)} AS revenue_share_pct
FROM c
"""

SALES_PERIOD_TOTALS_SQL = f"""
WITH s AS (
  SELECT product_id, count(*) AS n, sum(quantity) AS q, sum({dec('revenue')}) AS r FROM {UNIQUE_SALES} u
  WHERE date BETWEEN DATE '{YEAR_START}' AND DATE '{YEAR_END}' GROUP BY 1
), a AS (SELECT DISTINCT product_name AS phrase FROM production_requests),
m AS (SELECT DISTINCT a.phrase, p.id FROM a JOIN products p ON {match_expr('p.name', 'a.phrase')}),
t AS (SELECT m.phrase, sum(n) AS n, sum(q) AS q, sum(r) AS r FROM m JOIN s ON s.product_id = m.id GROUP BY 1)
SELECT a.phrase, CAST(coalesce(n, 0) AS BIGINT) AS total_records, CAST(coalesce(q, 0) AS BIGINT) AS total_quantity,
       CAST(round(coalesce(r, 0), 2) AS DOUBLE) AS total_revenue
FROM a LEFT JOIN t ON t.phrase IS NOT DISTINCT FROM a.phrase
"""

REVENUE_BRIDGE_SQL = f"""
WITH s AS (
  SELECT lower(trim(nfc_normalize(channel))) AS channel, lower(trim(nfc_normalize(region))) AS region, product_id,
         year(date) = 2025 AS now, quantity, CAST(revenue AS DECIMAL(24,6)) AS revenue
  FROM {UNIQUE_SALES} s WHERE date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
),
p AS (
  SELECT channel, region, product_id, coalesce(sum(quantity) FILTER (NOT now), 0) AS q0, coalesce(sum(quantity) FILTER (now), 0) AS q1,
         coalesce(sum(revenue) FILTER (NOT now), 0) AS r0, coalesce(sum(revenue) FILTER (now), 0) AS r1
  FROM s GROUP BY ALL
),
g AS (
  SELECT channel, region, sum(r0) AS b, sum(r1) AS a, coalesce(sum(r1 - r0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS rng,
         sum(q0) FILTER (q0 > 0 AND q1 > 0) AS q0, sum(q1) FILTER (q0 > 0 AND q1 > 0) AS q1,
         CAST(sum(r0) FILTER (q0 > 0 AND q1 > 0) AS DOUBLE) AS r0, CAST(sum(r1) FILTER (q0 > 0 AND q1 > 0) AS DOUBLE) AS r1,
         sum(q1 * CAST(r0 AS DOUBLE) / q0) FILTER (q0 > 0 AND q1 > 0) AS s
  FROM p GROUP BY ALL
)
SELECT channel, region, CAST(round(b, 2) AS DOUBLE) AS revenue_2024, CAST(round(a, 2) AS DOUBLE) AS revenue_2025,
       coalesce(round(r1 - s, 2), 0.0) AS price_effect, coalesce(round(s - q1 * r0 / q0, 2), 0.0) AS mix_effect,
       coalesce(round((q1 - q0) * r0 / q0, 2), 0.0) AS volume_effect, CAST(round(rng, 2) AS DOUBLE) AS range_effect
FROM g
"""

EASTER_PROJECTION_SQL = f"""
WITH feast(y, day) AS (VALUES (2025, DATE '2025-04-20'), (2026, DATE '2026-04-05')),
q AS (
  SELECT p.name, y, CAST(datediff('day', s.date, day) // 7 AS INTEGER) AS week, CAST(sum(s.quantity) AS BIGINT) AS q
  FROM {UNIQUE_SALES} s JOIN products p ON p.id = s.product_id JOIN feast ON datediff('day', s.date, day) BETWEEN 7 AND 90
  WHERE p.category = 'Saisonware' GROUP BY ALL
),
g AS (
  SELECT a.name, CASE WHEN sum(b.q) > 0 THEN sum(a.q) / sum(b.q) ELSE 1.06 END AS growth
  FROM q a JOIN q b ON b.name = a.name AND b.week = a.week AND a.y = 2026 AND b.y = 2025 GROUP BY 1
)
SELECT q.name AS product_name, week, DATE '2027-03-28' - (7 * week + 6) AS week_start, q AS last_quantity,
       CAST(coalesce(growth, 1.06) AS DOUBLE) AS growth, q * CAST(coalesce(growth, 1.06) AS DOUBLE) AS projected_quantity
FROM q LEFT JOIN g ON g.name = q.name WHERE y = 2026
"""
