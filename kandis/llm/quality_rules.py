"""Document quality rules: one projection that measures each text and applies a table of
thresholds, built from Spark's own functions only.

Everything is computed inside a row, so nothing is shuffled and no source or group of
copies can overload a task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = " \t\n\u000b\u000c\r"
_GAP = r"[\x20\x09-\x0D]+"
_WINDOW = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and as at be by for from have he in is it of on or that the this to was were what which with "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec ce dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "como con del el es las los más no para por se su una y"
).split()


class Rule(NamedTuple):
    """Keep a document only if ``metric`` lies between ``least`` and ``most``."""

    metric: str
    least: float
    most: float


#: Ratios are per word, but for duplicate lines, which are per line with a word. One stop word is
#: added to a text's own, so that a short text without any passes.
THRESHOLDS = (
    Rule("n_words", 10, float("inf")),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_ratio", 0, 0.1),
    Rule("stop_word_ratio", 0.01, 1),
    Rule("duplicate_line_ratio", 0, 0.5),
    Rule("repeat_ratio", 0, 0.2),
)


def text_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with counts of words, symbols, repeated lines and repeated passages.

    Words are separated by white space.  ``n_repeat_words`` counts the words that lie in a
    five-word window occurring at least twice in the text.  A null, empty or blank text has
    zero of everything.
    """
    n = F.size("_words")
    staged = documents.withColumns({
        "_words": F.filter(F.split(F.coalesce(text, F.lit("")), _GAP), lambda w: w != ""),
        "_lines": F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != ""),
        "n_symbols": F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long"),
    }).withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
    }).drop("_words", "_lines")
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - _WINDOW),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(_WINDOW)]),
    )
    none = F.array().cast("array<struct<hash: bigint, at: int>>")
    # Most texts repeat no window; only the others sort theirs to find which and where.
    staged = staged.withColumn(
        "_windows", F.when(F.size("_hashes") >= _WINDOW, windows).otherwise(F.array().cast("array<bigint>"))
    ).drop("_hashes").withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ).otherwise(none),
    ).drop("_windows")
    twice = F.filter(
        "_sorted",
        lambda w, i: F.coalesce(w["hash"] == F.get("_sorted", i + 1)["hash"], F.lit(False))
        | F.coalesce(w["hash"] == F.get("_sorted", i - 1)["hash"], F.lit(False)),
    )
    staged = staged.withColumn("_at", F.sort_array(F.transform(twice, lambda w: w["at"]))).drop("_sorted")
    # A window adds its five words, less those that the next repeated window covers too.
    gaps = F.transform("_at", lambda p, i: F.least(F.lit(_WINDOW), F.coalesce(F.get("_at", i + 1) - p, F.lit(_WINDOW))))
    return staged.withColumn("n_repeat_words", F.aggregate(gaps, F.lit(0), lambda a, x: a + x).cast("long")).drop("_at")


def _metrics() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "n_words": F.col("n_words"),
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_ratio": per("n_symbols", "n_words"),
        "stop_word_ratio": (F.col("n_stop_words") + 1) / F.greatest("n_words", F.lit(1)),
        "duplicate_line_ratio": per("n_dup_lines", "n_lines"),
        "repeat_ratio": per("n_repeat_words", "n_words"),
    }


def compile_rules(thresholds: tuple[Rule, ...]) -> Column:
    """One boolean expression over the measures: true if every threshold holds."""
    metrics = _metrics()
    passed = F.lit(True)
    for rule in thresholds:
        passed = passed & metrics[rule.metric].between(rule.least, rule.most)
    return passed


def apply_quality_rules(documents: DataFrame, thresholds: tuple[Rule, ...] = THRESHOLDS, text: str = "text") -> DataFrame:
    """``documents`` with their measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ten words, or with over a fifth of their words
    in repeated passages; ``kept`` also needs every threshold.  Null and empty texts fail.
    Columns of ``documents`` named like a measure are replaced; repeated rows stay.
    """
    measured = text_measures(documents, text)
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds))
