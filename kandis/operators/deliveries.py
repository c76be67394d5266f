"""Repeated ids across deliveries, without reading earlier deliveries again.

Each delivery leaves one bit per id behind, in bitmaps of 32,768 neighbouring ids.  A new
delivery is compared with the bitmaps.  They are small because ids are handed out in sequence;
ids scattered over a wide range would take up to 4 KB each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITMAPS = "delivery string, bucket long, ids binary, rows long"


def id_bitmaps(rows: DataFrame) -> DataFrame:
    """The ids of each ``delivery`` as bitmaps, with the number of rows behind each; null ids are left out."""
    return rows.where("id is not null").groupBy("delivery", F.bitmap_bucket_number("id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids"), F.count(F.lit(1)).alias("rows")
    )


def repeated_ids(new: DataFrame, known: DataFrame) -> DataFrame:
    """Per new delivery: its ``rows``, how many repeat an id of their own delivery
    (``repeated_within``), and how many different ids came with an earlier one (``seen_before``).

    Both arguments are :func:`id_bitmaps`.  New deliveries follow the known ones, in the order
    of their names.  Over all deliveries, the repeats add up to rows less different ids.
    """
    before = known.groupBy("bucket").agg(F.bitmap_or_agg("ids").alias("ids")).select(F.lit(None).cast("string").alias("delivery"), "bucket", "ids", F.lit(0).alias("rows"))
    touched = before.join(new.select("bucket").distinct(), "bucket", "left_semi").select("delivery", "bucket", "ids", "rows")
    order = Window.partitionBy("bucket").orderBy(F.col("delivery").asc_nulls_first())
    upto = lambda last: F.coalesce(F.bitmap_count(F.bitmap_or_agg("ids").over(order.rowsBetween(Window.unboundedPreceding, last))), F.lit(0))
    counted = touched.unionByName(new.select("delivery", "bucket", "ids", "rows")).select(
        "delivery", "rows", F.bitmap_count("ids").alias("own"), (upto(0) - upto(-1)).alias("fresh")
    )
    return counted.where("delivery is not null").groupBy("delivery").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("own")).alias("repeated_within"), F.sum(F.col("own") - F.col("fresh")).alias("seen_before")
    )
