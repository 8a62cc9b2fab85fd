"""Prepares the documents table for language-model training, stage by stage.

Rejects documents of low quality, keeps one of each group of near-duplicates,
drops documents with benchmark passages, exchanges personal data for
surrogates and encodes what is left as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscore.llm import byte_pairs, contamination, near_duplicates, quality, surrogates
from callscore.llm.storage import stored
from callscore.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents."""
    return byte_pairs.encode_texts(docs, byte_pairs.tokenizer_source())


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("contamination", keep_uncontaminated),
    ("surrogates", hide_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each reads what the one before has stored."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
