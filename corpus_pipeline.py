"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the tables folder, and
returns a frame that is written before the next stage reads it, so a lost executor never
costs more than one stage.  All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kandis.llm.decontamination import remove_contaminated
from kandis.llm.jobs import table, vocabulary_path
from kandis.llm.languages import fit_languages, identify_languages
from kandis.llm.near_duplicates import drop_near_duplicates
from kandis.llm.packing import pack_documents
from kandis.llm.quality_ranking import fit_ranking, rank_quality
from kandis.storage import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking rejects."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return rank_quality(docs, fit_ranking(docs, labels)).where("predicted = 1").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return identify_languages(docs, fit_languages(docs)).where("not rejected").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the remaining documents' tokens."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir))
    return docs
