"""From raw documents to token ids: the corpus pipeline.

Five stages, each working on all that the one before it kept: quality filtering, one
document for each group of near duplicates, removal of documents with benchmark passages,
masking of personal data, and tokenization.  Every stage is written as Parquet and read
again, so a lost executor or a stopped run never costs more than the stage at hand.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platterflow.llm import bpe_automaton, decontamination, near_duplicates, personal_data, quality_rules
from platterflow.llm.queries import BPE_VOCABULARY
from platterflow.llm.tables import read, saved


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark", "item_id", "text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks the spans and brings ``n_chars``, the length of the text, up to date."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without their text, as packed token ids and decoded text."""
    vocabulary = bpe_automaton.read_vocabulary(spark, f"{os.environ['TOKENIZER_DIR']}/{BPE_VOCABULARY}")
    kept = [name for name in docs.columns if name != "text"]
    coded = bpe_automaton.encode_texts(docs, vocabulary, carry=kept)
    return coded.select(*[F.col("record")[name].alias(name) for name in kept], "n_tokens", "ids", "decoded")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
