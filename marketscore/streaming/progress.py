"""Data collection progress from the stream of interview uploads.

Per market and round: distinct uploads, distinct interviews and the latest upload
time. Late uploads must count whatever their delay, so no watermark can retire
deduplication state; instead of keeping every upload id in a state store, the
stream runs through the per-round incremental job (``streaming.incremental``):
each micro-batch stores its rows and recounts only the rounds it touches, exactly,
from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.functions.expressions import col
from marketscore.spec import MARKET_KEYS
from marketscore.streaming.incremental import IncrementalRounds, run_stream


#: Rows that one task counts, in about 330 MB of memory.
ROWS_PER_TASK = 100_000


def spread_interviews(rows: DataFrame) -> DataFrame:
    """The rows in as many partitions as their number asks for, each interview whole in one of them."""
    return rows.repartition(rows.count() // ROWS_PER_TASK + 1, "interview_uuid")


def collection_counts(rows: DataFrame, keys=MARKET_KEYS) -> DataFrame:
    """Distinct uploads and interviews and the latest upload time per market.

    Built bottom-up from hash aggregates: copies of an upload collapse per
    (market, interview, upload), then per (market, interview), then per market.
    Nearly every upload is a group of its own, so the rows are spread first: a task
    that reads a large file would otherwise keep a group for each of its rows.
    """
    keys = [col(k) for k in keys]
    per_upload = spread_interviews(rows).groupBy(*keys, "interview_uuid", "submission_id").agg(
        F.max("submission_time").alias("last"))
    per_interview = per_upload.groupBy(*keys, "interview_uuid").agg(
        F.count(F.lit(1)).alias("n_ids"), F.max("last").alias("last"))
    return per_interview.groupBy(*keys).agg(
        F.sum("n_ids").cast("long").alias("n_submissions"),
        F.count(F.lit(1)).alias("n_interviews"),
        F.max("last").alias("last_submission_time"),
    )


#: What the counts read; the survey's other columns, about a hundred, are neither stored nor sorted.
COUNTED = (*MARKET_KEYS, "interview_uuid", "submission_id", "submission_time")
COUNTS_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in MARKET_KEYS]
    + [T.StructField("n_submissions", T.LongType()), T.StructField("n_interviews", T.LongType()),
       T.StructField("last_submission_time", T.TimestampType())]
)


def stream_interview_counts(spark: SparkSession, source_path: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Uploads, interviews and latest upload time per market once the stream is drained."""
    state = IncrementalRounds(spark, root, collection_counts, COUNTS_SCHEMA, columns=COUNTED)
    return run_stream(spark, source_path, state, files_per_batch)
