"""The operators with their production parameters, each over a whole tables folder.

A job takes a session and the folder, and returns one row per document, page, conversation
or piece.  Digests stand in for long values, so that results stay comparable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.llm.decontamination import find_benchmark_text
from kandis.llm.languages import fit_languages, identify_languages
from kandis.llm.manifest import build_manifest, fold, path_digest, row_digest
from kandis.llm.near_duplicates import group_near_duplicates
from kandis.llm.packing import pack_documents
from kandis.llm.phrases import find_collocations
from kandis.llm.pieces import encode_pieces
from kandis.llm.quality_ranking import fit_ranking, rank_quality
from kandis.llm.quality_rules import apply_quality_rules
from kandis.llm.toxicity import fit_toxicity, score_toxicity
from kandis.llm.url_filters import judge_urls
from kandis.llm.warc import read_records, write_archives

#: Host, path prefix and verdict of the crawl's standing rules.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_number(of: int) -> Column:
    """The document's number from 0 to ``of - 1``, by which some are held out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(-1))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the crawl rules allow, and the rule that decided."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name one."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", split_number(3) == 1)
    model = fit_languages(documents.where("not held_out"))
    return identify_languages(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of every document, and whether it is kept."""
    return apply_quality_rules(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with its checksum."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document, a fifth of them held out of training."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", split_number(5) == 0)
    labels = table(spark, tables_dir, "labels").where(split_number(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return rank_quality(documents, fit_ranking(documents, labels)).select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned toxicity score for every document, a third of them held out of training."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", split_number(3) == 1)
    labels = table(spark, tables_dir, "labels").where(split_number(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return score_toxicity(documents, fit_toxicity(documents, labels)).select("doc_id", "held_out", "score", "predicted")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    found = find_benchmark_text(
        table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    index = write_archives(table(spark, tables_dir, "pages"))
    return read_records(index, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of two to four words that belong together most, in every language."""
    return find_collocations(table(spark, tables_dir, "documents").select("text", "lang"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the dataset's hash tree, and an audit that must notice changes.

    The audit lower-cases the texts of a third of the documents and computes the root again
    from each document and its siblings; it differs wherever a text was changed.
    """
    documents = table(spark, tables_dir, "documents")
    fields = lambda text: row_digest([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, fields(F.translate("text", capitals, capitals.lower())))
    leaves = documents.select("doc_id", "lang", fields(F.col("text")).alias("leaf"), changed.alias("changed"))
    found = build_manifest(leaves, "lang", "doc_id", "leaf").withColumn("folded_root", fold(F.coalesce("changed", "leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text they decode to, as digests."""
    encoded = encode_pieces(table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("piece_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
