"""A hash tree over a dataset, in which every row can prove that it belongs to the whole.

Rows of a group are numbered in order.  A node of the tree covers an interval of these
numbers: a row one number, a node above it those of up to eight nodes.  A node's ancestor of
some level is the one whose interval contains its own, found by joining on the part of the
number line that nodes of that level share; its siblings are what remains of the parent's
interval without its own.  The groups' top nodes form a tree of their own, whose top is the
hash of the dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.storage import materialize

#: Nodes under one parent.
WIDTH = 8


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values: each as its UTF-8 byte count, a colon and itself, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The top hash that a row's digest leads to with the siblings on its way up."""
    return F.aggregate(path, digest, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def path_digest(path: Column) -> Column:
    """One hash of all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _number(items: DataFrame, order: str) -> DataFrame:
    """Each item's interval (``first``, ``end``) among the items of its ``tree``, and their number ``size``."""
    ranged = items.repartitionByRange("tree", order, "digest").sortWithinPartitions("tree", order, "digest")
    placed = materialize(items.sparkSession, ranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    own = placed.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_least"), F.count("*").alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    own = own.select("tree", "_part", "_least", F.coalesce(before, F.lit(0)).alias("_before"), F.sum("_rows").over(tree).alias("size"))
    first = F.col("_at") - F.col("_least") + F.col("_before")
    return placed.withColumn("_part", part).join(own, ["tree", "_part"]).withColumn("first", first).withColumn(
        "end", F.col("first") + 1
    ).drop("_at", "_part", "_least", "_before")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every level above the rows, each with the ``nodes`` below it."""
    levels, covered, largest = [], 1, nodes.agg(F.max("size")).first()[0] or 0
    while covered < largest:
        runs = (
            nodes.where(F.col("size") > covered)
            .groupBy("tree", "size", F.expr(f"first div {covered * WIDTH}").alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("first", "end", "digest"))).alias("nodes"))
        )
        nodes = materialize(nodes.sparkSession, runs.select(
            "tree", "size", F.col("nodes")[0]["first"].alias("first"), F.element_at("nodes", -1)["end"].alias("end"),
            F.sha2(F.array_join("nodes.digest", ""), 256).alias("digest"), "nodes",
        ))
        levels.append(nodes)
        covered *= WIDTH
    return levels


def _with_paths(nodes: DataFrame, above: DataFrame | None, covered: int) -> DataFrame:
    """``nodes`` with their tree's top hash ``subroot`` and the siblings on the ``path`` to it.

    ``above`` has the same for the nodes of the next level, which cover up to ``covered`` rows.
    """
    no_path = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    top = nodes.where("first = 0 and end = size").withColumn("subroot", F.col("digest")).withColumn("path", no_path)
    if above is None:
        return top
    parents = above.select(
        "tree", F.expr(f"first div {covered}").alias("_run"), F.col("first").alias("_first"), F.col("end").alias("_end"),
        F.col("nodes").alias("_nodes"), "subroot", F.col("path").alias("_path"),
    )
    joined = lambda which: F.array_join(F.transform(F.filter("_nodes", which), lambda x: x["digest"]), "")
    siblings = F.struct(
        joined(lambda x: x["end"] <= F.col("first")).alias("left"), joined(lambda x: x["first"] >= F.col("end")).alias("right")
    )
    lower = nodes.where("not (first = 0 and end = size)").withColumn("_run", F.expr(f"first div {covered}"))
    inside = lower.join(parents, ["tree", "_run"]).where("_first <= first and end <= _end")
    return top.unionByName(inside.withColumn("path", F.concat(F.array(siblings), "_path")).select(*top.columns))


def _hash_tree(items: DataFrame, order: str) -> tuple[DataFrame, DataFrame]:
    """``items`` with ``subroot`` and ``path``, and the top node of every tree."""
    nodes = _number(items, order)
    levels = [nodes, *_levels(nodes)]
    tops = [x.where("first = 0 and end = size").select("tree", "digest") for x in levels]
    above = None
    for k in reversed(range(len(levels))):
        above = _with_paths(levels[k], above, WIDTH ** (k + 1))
    top = tops[0]
    for other in tops[1:]:
        top = top.unionByName(other)
    return above.drop("first", "end", "size"), top


def build_manifest(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with the hash of their group, ``subroot``, of the dataset, ``root``, and their ``path``.

    Rows of a ``group`` are put in the order of column ``order``, nulls first, rows that are
    equal in it by ``digest``; groups in the order of their names' bytes, null first.  ``path``
    lists for each level, from the row up to the root, the joined digests of the siblings to
    the ``left`` and to the ``right``.  Repeated rows are leaves of their own.  An empty table
    gives no rows.  ``path``, ``root`` and ``subroot`` in ``rows`` are replaced.
    """
    items = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(order).alias("order"),
        F.col(digest).alias("digest"), F.struct(*rows.drop("path", "root", "subroot").columns).alias("row"),
    )
    below, tops = _hash_tree(materialize(rows.sparkSession, items), "order")
    groups, root = _hash_tree(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name")
    upper = groups.select(F.col("name").alias("tree"), F.col("subroot").alias("root"), F.col("path").alias("_upper"))
    return below.join(upper, "tree").select("row.*", "subroot", "root", F.concat("path", "_upper").alias("path"))
