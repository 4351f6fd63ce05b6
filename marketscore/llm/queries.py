"""Jobs over the text, page and vector tables: (session, data folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscore.llm.exact_duplicates import exact_duplicates
from marketscore.llm.linked_secrets import linked_secrets
from marketscore.llm.main_text import extract_main_text
from marketscore.llm.near_duplicates import near_duplicate_classes
from marketscore.llm.nearest_vectors import nearest_vectors
from marketscore.llm.repeated_passages import repeated_passages
from marketscore.llm.sequence_packing import pack_sequences
from marketscore.llm.source_mix import mix_sources
from marketscore.llm.text_quality import score_quality
from marketscore.llm.token_alignment import align_tokens
from marketscore.llm.toxicity import score_toxicity
from marketscore.llm.url_rules import judge_urls
from marketscore.session import read_table

#: Sections of the web that the crawl leaves out, and exceptions from them.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Contents of a sentence-piece model; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its equal texts stays: the one with the largest id."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


def source_mix_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix with target weights takes of every document."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl keeps each page, by the rules for its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three quarters of the labelled ones.

    The rest, chosen by a checksum of the id, is held out to measure the scores.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, labels).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from heuristics alone."""
    return score_quality(read_table(spark, data_dir, "documents"))


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    documents = read_table(spark, data_dir, "documents")
    return align_tokens(documents, tokenizer_file(name="byte_bpe_50k.json"), piece_model())


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with the parts of logins that stand near each other."""
    return linked_secrets(read_table(spark, data_dir, "documents"))
