"""Score tables in and out: headed CSV for publication and the published archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.spec import SCORE_COLUMNS

SCORE_KEYS = ("country", "survey_round", "state", "county", "location")
MISSING = "NA"


def score_schema(keys=SCORE_KEYS) -> T.StructType:
    """Declared schema of a score table: string keys and double scores."""
    return T.StructType(
        [T.StructField(k, T.StringType()) for k in keys]
        + [T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS]
    )


def order_markets(df: DataFrame, keys=SCORE_KEYS) -> DataFrame:
    """Rows in key order, code-point order per key, NULL last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def publication_table(scores: DataFrame, keys=SCORE_KEYS) -> DataFrame:
    """The score table as published: its columns in order, rows in key order."""
    return order_markets(scores.select(*keys, *SCORE_COLUMNS), keys)


def write_scores_csv(scores: DataFrame, path: str, keys=SCORE_KEYS) -> None:
    """Overwrite ``path`` with headed CSV part files in key order; NA marks missing values.

    Spark writes doubles in their shortest round-trip form, so the file reads back
    to the same numbers; white space around names is kept, because keys compare
    as exact text. A global sort range-partitions the rows, so each part file
    holds a contiguous key range and the parts in name order are the table in order.
    """
    (
        publication_table(scores, keys)
        .write.mode("overwrite")
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", MISSING)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_score_table(scores: DataFrame, path: str) -> None:
    """Store scores as Parquet partitioned by country and round, replacing only the rounds present.

    Dynamic partition overwrite leaves every other round's files untouched, so
    scoring one month again replaces that month and nothing else.
    """
    (
        scores.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("country", "survey_round")
        .parquet(path)
    )


def read_score_table(spark: SparkSession, path: str, keys=SCORE_KEYS) -> DataFrame:
    """A score table written by ``write_score_table``, columns in publication order."""
    return spark.read.schema(score_schema(keys)).parquet(path).select(*keys, *SCORE_COLUMNS)


def read_scores_csv(spark: SparkSession, path: str, keys=SCORE_KEYS) -> DataFrame:
    """Read a score CSV written by ``write_scores_csv`` (or by hand) with NA as missing."""
    return (
        spark.read.schema(score_schema(keys))
        .option("header", True)
        .option("multiLine", True)
        .option("nullValue", MISSING)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def merge_into_archive(archive: DataFrame, new_scores: DataFrame, keys=SCORE_KEYS) -> DataFrame:
    """One current row per market and round: the new scores win, the archive keeps the rest.

    Keys compare as exact text with NULL equal to NULL, and repeats collapse to one row.
    Merging the same new scores twice gives the same archive. One grouping of both
    tables does it, so the new scores are computed once.
    """
    columns = [*keys, F.struct(*SCORE_COLUMNS).alias("scores")]
    both = archive.select(*columns, F.lit(0).alias("new")).union(new_scores.select(*columns, F.lit(1).alias("new")))
    return both.groupBy(*keys).agg(F.max(F.struct("new", "scores")).alias("last")).select(*keys, "last.scores.*")


def upsert_archive(spark: SparkSession, archive_path: str, new_scores: DataFrame, keys=SCORE_KEYS,
                   published: DataFrame | None = None) -> str:
    """Merge new scores into the Parquet archive at ``archive_path`` and return the new version's path.

    The archive is a folder of numbered versions; a merge writes the next version
    beside the current one and never rewrites a version in place, so a stopped
    run leaves the current version intact and a rerun produces the same content. An
    archive without a version starts from the ``published`` scores, if given.
    """
    from marketscore.sources.versioned import latest_version, next_version_path

    current = latest_version(spark, archive_path)
    if current:
        archive = spark.read.parquet(current)
    else:
        archive = published if published is not None else spark.createDataFrame([], score_schema(keys))
    merged = merge_into_archive(archive, new_scores, keys)
    target = next_version_path(spark, archive_path)
    merged.write.mode("overwrite").parquet(target)
    return target
