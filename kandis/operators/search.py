"""Phrase search over quality documents (SOPs, HACCP plans, audits).

A document hits a phrase when its title or content contains the phrase under the
plant's matching rule (ASCII-folded LIKE).  An index lists the documents that hold
each piece of three letters.  A phrase looks up its rarest pieces there, and only
documents that hold them all are read and tested, so many phrases never meet many
documents.  Phrases with fewer than three letters in a row have no piece; there are
few different ones, and those are tested against every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kandis.functions.text import ascii_fold, phrase_match
from kandis.storage import materialize

CONTENT_CHARS = 2000
#: Pieces of a phrase that are looked up; the phrase itself is tested afterwards.
LOOKED_UP = 3


def phrases_frame(spark: SparkSession, phrases: list[str]) -> DataFrame:
    """Search phrases numbered 1, 2, ... as ``query_id``."""
    return spark.createDataFrame(list(enumerate(phrases, start=1)), "query_id int, query string")


def _prepared(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("id").alias("doc_id"),
        "title",
        "category",
        F.substring("content", 1, CONTENT_CHARS).alias("content"),
        ascii_fold("title").alias("_title_f"),
        ascii_fold("content").alias("_content_f"),
    )


def _pieces(text: Column) -> Column:
    """All three letters in a row of a text, overlapping."""
    return F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), F.lit(1))


def build_index(docs: DataFrame) -> DataFrame:
    """``piece`` and ``doc_id`` for every different piece of a document's title or content."""
    pieces = F.array_union(_pieces(F.coalesce(ascii_fold("title"), F.lit(""))), _pieces(F.coalesce(ascii_fold("content"), F.lit(""))))
    return docs.select(F.explode(pieces).alias("piece"), F.col("id").alias("doc_id")).distinct()


def _candidates(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase`` and ``doc_id`` of the documents that hold its rarest pieces.

    ``phrases`` has ``phrase`` and its different ``pieces``.
    """
    asked = phrases.select("phrase", F.explode("pieces").alias("piece"))
    held = index.join(asked.select("piece").distinct(), "piece", "left_semi").groupBy("piece").agg(F.count("*").alias("n"))
    rarest = asked.join(held, "piece", "left").groupBy("phrase").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "piece"))).alias("by_number")
    ).where("by_number[0].n > 0").select("phrase", F.slice("by_number", 1, LOOKED_UP)["piece"].alias("pieces"))
    found = rarest.select("phrase", F.size("pieces").alias("wanted"), F.explode("pieces").alias("piece")).join(index, "piece")
    return found.groupBy("phrase", "doc_id", "wanted").count().where("count = wanted").select("phrase", "doc_id")


def _hits(docs: DataFrame, phrases: DataFrame, phrase_col: str, index: DataFrame) -> DataFrame:
    d = _prepared(docs)
    in_title = phrase_match("_title_f", F.col(phrase_col), text_folded=True)
    in_content = phrase_match("_content_f", F.col(phrase_col), text_folded=True)
    # A wildcard parts the letters that must stand together.
    literal = F.split(ascii_fold(phrase_col), "[%_]")
    asked = phrases.select(F.col(phrase_col).alias("phrase")).distinct().select(
        "phrase", F.array_distinct(F.flatten(F.transform(F.split(ascii_fold("phrase"), "[%_]"), _pieces))).alias("pieces")
    )
    looked_up = phrases.join(_candidates(index, asked), F.col(phrase_col) == F.col("phrase")).drop("phrase").join(d, "doc_id").where(in_title | in_content)
    short = phrases.where(~F.exists(literal, lambda x: F.length(x) >= 3)).join(d, in_title | in_content)
    hits = looked_up.unionByName(short.select(*looked_up.columns))
    return hits.withColumn("_rank", F.when(in_title, 1).otherwise(2)).drop("_title_f", "_content_f")


def search_documents(docs: DataFrame, phrases: DataFrame, limit: int = 3, index: DataFrame | None = None) -> DataFrame:
    """Up to ``limit`` documents per phrase: title hits first, then lower id.

    ``index`` is the documents' :func:`build_index`; it is made if none is given.
    """
    hits = _hits(docs, phrases.select("query_id", "query"), "query", index or materialize(docs.sparkSession, build_index(docs)))
    w = Window.partitionBy("query_id").orderBy("_rank", "doc_id")
    top = hits.withColumn("position", F.row_number().over(w)).where(F.col("position") <= limit)
    return top.select("query_id", "doc_id", "position", "title", "category", "content")


def search_documents_fallback(docs: DataFrame, phrases: DataFrame, limit: int = 3, index: DataFrame | None = None) -> DataFrame:
    """:func:`search_documents`, retrying phrases without a hit word by word.

    A phrase with no hit is split on white space; words longer than three
    characters are tried in order and the first that hits any document supplies up
    to ``limit`` documents by lowest id (``matched_word`` names it).
    """
    index = index or materialize(docs.sparkSession, build_index(docs))
    direct = search_documents(docs, phrases, limit, index)
    missing = phrases.join(direct.select("query_id").distinct(), "query_id", "left_anti")
    words = missing.select(
        "query_id",
        F.posexplode(F.split(F.regexp_replace("query", r"^\s+|\s+$", ""), r"\s+")).alias("_pos", "word"),
    ).where(F.length("word") > 3)
    hits = _hits(docs, words, "word", index)
    per_word = hits.withColumn(
        "position", F.row_number().over(Window.partitionBy("query_id", "_pos").orderBy("doc_id"))
    ).where(F.col("position") <= limit)
    first = per_word.withColumn("_first", F.min("_pos").over(Window.partitionBy("query_id")))
    retried = first.where(F.col("_pos") == F.col("_first")).select(
        "query_id", "doc_id", "position", F.col("word").alias("matched_word"), "title", "category", "content"
    )
    return direct.select(
        "query_id", "doc_id", "position", F.lit(None).cast("string").alias("matched_word"),
        "title", "category", "content",
    ).unionByName(retried)
