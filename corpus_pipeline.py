"""From raw documents to sampled token ids: five stages, each stored before the next one reads it.

Every stage takes (spark, docs, data_dir) and returns a DataFrame with the columns of ``documents``; the
last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm import near_duplicates, passages, pieces, quality_rules
from citelake.llm.queries import sample_mix, table
from citelake.scratch import Scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(docs).where("is_first").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that consist of repeated passages alone have no text left and go."""
    cut = passages.remove_repeated_passages(docs).where("n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def sample_target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return sample_mix(docs).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pieces.encode_pieces(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("target mix", sample_target_mix),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
