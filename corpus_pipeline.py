"""A corpus for training a language model: from raw documents to packed sequences.

Each stage takes ``(spark, docs, base)``, with ``docs`` the documents its predecessor kept and
``base`` the folder of the tables. ``run`` writes every stage's result and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelflow.llm import contamination, exact_dedup, near_duplicates, packing, quality
from panelflow.session import stage_table
from panelflow.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that importance resampling rejects."""
    return quality.keep_good(docs, read_table(spark, base, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return contamination.drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise and pack the documents, token ids included."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
