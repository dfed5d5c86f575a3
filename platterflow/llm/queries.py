"""The text operators applied to a folder of tables, with compact digests of their results.

Every function takes a SparkSession and a folder with ``documents.parquet`` and, where
named, ``labels.parquet`` or ``benchmark.parquet``, and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.llm import (
    bpe_automaton,
    decontamination,
    exact_copies,
    license_scan,
    personal_data,
    quality_rules,
    repeated_passages,
    sharding,
    toxicity,
)
from platterflow.llm.tables import read
from platterflow.session import work_dir

BPE_VOCABULARY = "word_bpe_49k.json"


def _span_list(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of e-mail, IP, card and phone spans per document, and where they are."""
    found = personal_data.find_personal_data(read(spark, folder, "documents", "doc_id", "text"), carry=["doc_id"])
    counts = [
        F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
        for kind in personal_data.KINDS
    ]
    return found.select(
        "record.doc_id", *counts, F.sha2(_span_list("base"), 256).alias("base_sha256"), _span_list("spans").alias("spans")
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 24 shards of a global random order; the shards are written whole."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    shards = sharding.write_shards(docs, f"{work_dir(spark, 'shards')}/documents")
    text = F.col("record.text")
    return shards.select(
        "record.doc_id",
        sharding.record_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; documents marked ``held_out`` take no part in learning."""
    docs = read(spark, folder, "documents", "doc_id", "text")

    def held_out(key: Column) -> Column:
        return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))

    labels = read(spark, folder, "labels", "doc_id", "toxic").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, labels, carry=["doc_id"])
    return scored.select(
        "record.doc_id",
        held_out(F.col("record.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its token ids and of the decoded text.

    ``tokenizers`` is the folder of vocabulary files, by default the one that TOKENIZER_DIR names.
    """
    vocabulary = bpe_automaton.read_vocabulary(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/{BPE_VOCABULARY}")
    coded = bpe_automaton.encode_texts(read(spark, folder, "documents", "doc_id", "text"), vocabulary, carry=["doc_id"])
    return coded.select(
        "record.doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that repeat 50 bytes of a document with a smaller doc_id, removed."""
    return repeated_passages.remove_repeated(read(spark, folder, "documents", "doc_id", "text"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = quality_rules.quality_report(read(spark, folder, "documents", "doc_id", "text"), carry=["doc_id"])
    return judged.select(
        "record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.col("quality").alias("quality_probability"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    found = license_scan.scan_licences(read(spark, folder, "documents", "doc_id", "text"), carry=["doc_id"])
    return found.select(
        "record.doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in windows of benchmark items."""
    found = decontamination.find_contamination(
        read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"), carry=["doc_id"]
    )
    return found.select(
        "record.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all texts equal to its own."""
    marked = exact_copies.mark_copies(read(spark, folder, "documents", "doc_id", "text"), carry=["doc_id"])
    return marked.select("record.doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")
