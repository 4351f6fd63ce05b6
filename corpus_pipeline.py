"""Prepare a training corpus: drop toxic and repeated documents, mix sources, pack sequences.

Each stage reads what the one before it wrote. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketscore.llm.exact_duplicates import drop_exact_duplicates
from marketscore.llm.near_duplicates import drop_near_duplicates
from marketscore.llm.queries import tokenizer_file
from marketscore.llm.sequence_packing import pack_sequences
from marketscore.llm.source_mix import repeat_to_mix
from marketscore.llm.toxicity import drop_toxic
from marketscore.session import read_table, stage_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar does not judge toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return repeat_to_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All pieces of the mixed documents, placed in sequences of 2048 tokens."""
    return pack_sequences(docs, tokenizer_file())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("source_mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(spark, stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
