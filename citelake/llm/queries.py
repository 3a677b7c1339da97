"""The operators applied to the tables of a data folder: one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citelake.llm import (
    fill_middle,
    language_model,
    licenses,
    main_text,
    mixing,
    near_duplicates,
    passages,
    pieces,
    quality_rules,
    secret_scan,
    vector_graph,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat an earlier passage, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"), "removed_spans"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its near-duplicate class, the number of documents it matches, and whether it stands for the class."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: length, symbol, line and repetition counts, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.judge_quality(docs).select(
        "doc_id", *[f"measures.{c}" for c in counts], "base_failed", "kept", "failed_rules"
    )


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its log probability under a model of nine tenths of the corpus, and under word counts alone."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    docs = docs.withColumns({"held_out": held_out, "learn": ~held_out})
    return language_model.score_documents(docs, learn="learn").drop("learn")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: sampled SentencePiece ids of the whole text, and whether decoding gives the text back."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.encode_pieces(docs, decode=True)
    lossless = F.col("decoded_text").eqNullSafe(F.col("text"))
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), lossless.alias("lossless"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web page: the article's text without what surrounds it."""
    pages = main_text.extract_pages(table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_graph.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the license notices in its text, with their coverage and place."""
    return licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


#: A little less English, and topics about as they are.
MIX_TARGETS = {
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12},
    "topic": {"law": 0.03, "technology": 0.02},
}
#: No source above 15 % of the tokens.
MIX_CAPS = {"source": 0.15}


def sample_mix(docs: DataFrame) -> DataFrame:
    """Documents sampled to the target mix, with their topic and sampling probability."""
    return mixing.sample_to_targets(docs.withColumn("topic", mixing.topic_of(F.col("text"))), MIX_TARGETS, caps=MIX_CAPS)


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled to the target mix, with their categories and sampling probabilities."""
    return sample_mix(table(spark, data_dir, "documents")).select("doc_id", "source", "lang", "topic", "sampling_probability")


def gap_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how its lines are cut and ordered for gap filling, with digests of the new and the restored text."""
    rows = fill_middle.fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    restored = fill_middle.original_text(F.col("fim_text"), F.col("form"))
    return rows.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the secrets in its text, those of known formats counted, with a digest of their places."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_scan.learn_model(secret_scan.labelled_strings(docs))
    rows = secret_scan.scan_secrets(docs, model)
    kinds = [f.kind for f in secret_scan.FORMATS]
    counts = [F.size(secret_scan.of_kinds(F.col("secrets"), (kind,))).cast("long").alias(f"n_{kind}") for kind in kinds]
    known = secret_scan.spans_text(secret_scan.of_kinds(F.col("secrets"), tuple(kinds)))
    return rows.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), secret_scan.spans_text(F.col("secrets")).alias("spans"))
