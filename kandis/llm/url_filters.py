"""Allow and block rules for URLs, matched by a sort-merge range join.

A rule names a host and a path prefix; it fits every URL on that host or a subdomain
whose path starts with the prefix.  Reversing the host's labels turns each rule into an
interval of sorted keys: everything that starts with ``com.example<NUL>/blog/`` lies
between that key and the same key followed by the highest character.  Intervals either
nest or are disjoint, so one sorted sweep over rules and URLs keeps a stack of open
rules, whose top is the longest rule that contains the current key.

The sweep is distributed: keys are range-partitioned together with a row number (a host
with a third of all URLs spreads over many partitions), each partition sweeps its own
range, and the rule still open at its start comes from the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kandis.storage import materialize

#: Between host and path in a key; sorts below every character of a host.
_NUL = "\u0000"
#: Ends a rule's interval: no text sorts above it.
_TOP = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(_lower_ascii(rest), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(_NUL), path)


def _boundaries(rules: DataFrame) -> DataFrame:
    """Two events for each rule: where it opens, with itself as the stack's top, and where
    it closes, with the rule around it (or none) as the top."""
    own = rules.select(
        "host", "path", F.struct(F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_len")).alias("top")
    )
    shorter = own.select(
        "host", F.col("path").alias("inner"),
        F.explode(F.transform(F.sequence(F.lit(0), F.length("path")), lambda n: F.substring("path", F.lit(1), n))).alias("path"),
    ).where("path <> inner")
    around = (
        shorter.join(own, ["host", "path"])
        .groupBy("host", F.col("inner").alias("path"))
        .agg(F.max_by("top", F.length("path")).alias("around"))
    )
    labels = F.split("host", r"\.")
    return own.join(around, ["host", "path"], "left").select(
        F.inline(F.array(
            F.struct(_key(labels, F.col("path")).alias("key"), F.struct(F.col("top").alias("rule")).alias("top")),
            F.struct(F.concat(_key(labels, F.col("path")), F.lit(_TOP)).alias("key"), F.struct(F.col("around").alias("rule")).alias("top")),
        ))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    ``rules`` has ``host`` (lower case), ``path`` (starting with ``/``) and ``verdict``
    (``allow`` or ``block``).  The longest rule text wins; at equal length the one with the
    longer host.  A rule given twice counts once, and blocks if either copy does.  A URL no
    rule fits gets a null rule and ``default``.  A null URL, or one without ``://``, has an
    empty host and path and so gets the default.  Every row of ``pages`` comes back once,
    repeated rows included; columns of ``pages`` named like a result column are replaced.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))  # 'block' > 'allow'
    depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    urls = pages.select(
        F.monotonically_increasing_id().alias("_row"), F.struct(*kept).alias("_page"),
        url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
    )
    labels = F.split("host", r"\.")
    # One key for the host itself and one for each parent domain that a rule could name.
    keys = urls.select(
        "*", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(depth)))).alias("_depth")
    ).select("_row", "_page", "host", "path", _key(F.slice(labels, -F.col("_depth"), F.col("_depth")), F.col("path")).alias("key"))
    events = keys.unionByName(_boundaries(rules), allowMissingColumns=True)
    swept = materialize(
        events.sparkSession,
        events.repartitionByRange("key", F.col("_row").asc_nulls_first()).withColumn("part", F.spark_partition_id()),
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        swept.groupBy("part").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("key"))).alias("at_end"))
        .select("part", F.last("at_end", ignorenulls=True).over(before).alias("at_start"))
    )
    sweep = Window.partitionBy("part").orderBy("key", F.col("_row").asc_nulls_first())
    top = F.coalesce(F.last("top", ignorenulls=True).over(sweep), F.col("at_start"))["rule"]
    found = swept.join(carried, "part").withColumn("open", top).where("_row is not null")
    best = F.max(F.when(F.col("open").isNotNull(), F.struct(F.length("open.rule"), "open.host_len", "open.rule", "open.verdict")))
    return (
        found.groupBy("_row").agg(F.first("_page").alias("_page"), F.first("host").alias("host"), F.first("path").alias("path"), best.alias("best"))
        .select("_page.*", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
    )
