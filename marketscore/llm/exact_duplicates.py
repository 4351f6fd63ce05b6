"""Exact duplicates by content hash, with a byte comparison inside each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, without_ids

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A to Z lower-cased and nothing else changed; null becomes empty.

    ``translate`` makes an object of every character, so it is left to texts that are not ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def content_hash(text: Column) -> Column:
    """128 bits of the text's content."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    hash_text: Callable[[Column], Column] = content_hash,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For every document, the one of its equal texts that stays.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the normalised text), one row per input row. Texts are equal when they
    match after lower-casing A to Z. ``keep`` names the id that stays, "smallest"
    or "largest". A null text equals an empty one. Rows that repeat an id stay or
    go together, and a row without an id stays only if its whole group has none.

    Groups form by hash as partial counts, so a text that fills a third of the
    table is one row per task. Equal hashes are then proven by comparing each
    group's smallest and largest text; where they differ, the hash collided and
    the group is divided by the texts themselves.
    """
    checkpoint_root(documents.sparkSession)
    smallest_or_largest = {"smallest": F.min, "largest": F.max}[keep]
    texts = documents.select(
        F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text")
    ).withColumn("content", hash_text(F.col("text")))

    def grouped(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            smallest_or_largest("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )

    def decided(rows: DataFrame, groups: DataFrame, *keys: str) -> DataFrame:
        return (
            rows.select("doc_id", *keys, F.sha2("text", 256).alias("text_sha256"))
            .join(groups, list(keys), "left")
            .select(
                "doc_id",
                F.coalesce("keep_id", "doc_id").alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                F.expr("coalesce(doc_id = keep_id, keep_id is null)").alias("kept"),
                "text_sha256",
            )
        )

    repeated = grouped(texts, "content").where("group_size > 1").checkpoint()
    collided = (
        texts.join(repeated, "content", "left_semi")
        .groupBy("content")
        .agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .where("first <> last")
        .select("content")
        .checkpoint()
    )
    if collided.isEmpty():
        return decided(texts, repeated, "content")
    apart = texts.join(collided, "content", "left_semi")
    return decided(texts.join(collided, "content", "left_anti"), repeated, "content").union(
        decided(apart, grouped(apart, "text"), "text")
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents without all but one of each group of equal texts, with their columns."""
    dropped = exact_duplicates(documents, keep).where("not kept").select("doc_id")
    return without_ids(documents, dropped)
