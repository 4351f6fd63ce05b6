"""Keeping per-round tables current as interview uploads arrive.

Scores (and collection counts) of one country and round depend only on that
round's rows, so a new batch is handled by recomputing exactly the rounds it
touches:

1. the batch's rows are stored under ``received/``, partitioned by country, round
   and batch id; writing a batch again replaces only its own partitions;
2. every touched round is recomputed over all rows received for it so far;
3. the recomputed rows are written once to ``updates/batch_id=<id>``, the change
   feed of that batch (every market of a touched round, so every market whose
   values changed is in it);
4. those rounds' partitions of ``scores/`` are replaced from the feed (dynamic
   partition overwrite), so markets that vanished from a round vanish too;
5. the batch id is appended to ``batches/``, the log a restart consults.

Each step is idempotent, so a batch that is run twice, or rerun after a stop,
leaves the same tables. Late rows for an old round simply recompute that round.
The state is the received rows themselves, read per round, so nothing grows in
memory with the stream's length.
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.plans.scoring import score_markets
from marketscore.session import checkpoint_root, stream_reader, table_files
from marketscore.sources.exports import score_schema, write_score_table
from marketscore.sources.survey import stored_survey_schema, survey_schema
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

ROUND_KEYS = ["country", "survey_round"]


def new_state_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's state under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}"


class IncrementalRounds:
    """The received rows, a per-round result table and the batch log of one incremental job.

    ``job`` maps the received rows of some rounds to their result rows, which
    carry ``country`` and ``survey_round``; ``result_schema`` describes them.
    Only the ``columns`` that the job reads are stored, or all if none are named.
    """

    def __init__(self, spark: SparkSession, root: str, job, result_schema: T.StructType,
                 schema: T.StructType | None = None, columns: tuple[str, ...] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.job = job
        self.result_schema = result_schema
        self.schema = schema or survey_schema()
        self.columns = columns

    @property
    def received_path(self) -> str:
        return f"{self.root}/received"

    @property
    def scores_path(self) -> str:
        return f"{self.root}/scores"

    @property
    def log_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def updates_path(self) -> str:
        return f"{self.root}/updates"

    def updates(self, batch_id: int | None = None) -> DataFrame:
        """Rows emitted by one batch (or by all), with the batch id."""
        schema = T.StructType(list(self.result_schema.fields) + [T.StructField("batch_id", T.LongType())])
        try:
            feed = self.spark.read.schema(schema).parquet(self.updates_path)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return feed if batch_id is None else feed.where(F.col("batch_id") == batch_id)

    def _stored_fields(self) -> list[T.StructField]:
        return [f for f in self.schema.fields if self.columns is None or f.name in self.columns]

    def _received_schema(self) -> T.StructType:
        return T.StructType(self._stored_fields() + [T.StructField("batch_id", T.LongType())])

    def processed_batches(self) -> DataFrame:
        try:
            return self.spark.read.schema("batch_id long").parquet(self.log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], "batch_id long")

    def is_processed(self, batch_id: int) -> bool:
        return self.processed_batches().where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def process(self, batch: DataFrame, batch_id: int, parts: list[int] | None = None) -> None:
        """Store, rescore and log one batch; a batch already logged is skipped.

        The log gets the numbers of the batch's ``parts`` instead of its own, if given.
        """
        if self.is_processed(batch_id):
            return
        rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in self._stored_fields()])
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("country", "survey_round", "batch_id").parquet(self.received_path))
        # The touched rounds are at most countries x months, so they are listed and
        # turned into a partition filter: only their folders of received/ are read.
        touched = rows.select(*ROUND_KEYS).distinct().collect()
        if not touched:
            self._log(parts or [batch_id])
            return
        wanted = reduce(lambda a, b: a | b, [
            (F.col("country") == r["country"]) & (F.col("survey_round") == r["survey_round"]) for r in touched
        ])
        received = self.spark.read.schema(self._received_schema()).parquet(self.received_path).where(wanted)
        result = self.job(received.drop("batch_id"))
        names = [f.name for f in self.result_schema.fields]
        (result.select(*names).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.updates_path))
        write_score_table(self.updates(batch_id).drop("batch_id"), self.scores_path)
        self._log(parts or [batch_id])

    def _log(self, numbers: list[int]) -> None:
        rows = self.spark.createDataFrame([(n,) for n in numbers], "batch_id long")
        rows.coalesce(1).write.mode("append").parquet(self.log_path)

    def scores(self) -> DataFrame:
        """The current result table, columns in declared order."""
        names = [f.name for f in self.result_schema.fields]
        try:
            table = self.spark.read.schema(self.result_schema).parquet(self.scores_path)
        except AnalysisException:
            table = self.spark.createDataFrame([], self.result_schema)
        return table.select(*names)


class IncrementalScores(IncrementalRounds):
    """Incremental market scores: the result of each touched round is ``score_markets`` over it."""

    def __init__(self, spark: SparkSession, root: str, spec: ScoreSpec = DEFAULT_SPEC,
                 schema: T.StructType | None = None):
        super().__init__(spark, root, lambda rows: score_markets(rows, spec), score_schema(), schema)
        self.spec = spec


def score_batches(spark: SparkSession, batches, root: str, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed ``(batch_id, DataFrame)`` pairs in order, with the numbers of their parts if they have any.

    Returns the resulting score table.
    """
    state = IncrementalScores(spark, root, spec)
    for batch_id, batch, *parts in batches:
        state.schema = batch.schema
        state.process(batch, batch_id, *parts)
    return state.scores()


def export_batches(spark: SparkSession, path: str, root: str) -> list[tuple[int, DataFrame, list[int]]]:
    """All files of an export folder that the state at ``root`` has not taken up yet, as one batch.

    Every file may hold rows of every round, so a batch for each would rescore all rounds once a file.
    A file's number is a hash of its path, so it stays the same when files are added. The batch's own
    number counts the files taken up before it: a batch that was stopped is replaced by the next one,
    which holds the same files and any that have arrived since.
    """
    schema = stored_survey_schema(spark, path)
    known = {row["batch_id"] for row in IncrementalScores(spark, root).processed_batches().collect()}
    number = lambda file: int.from_bytes(sha256(file.encode()).digest()[:8], "big") >> 1
    files = {number(file): file for file in sorted(table_files(spark, path))}
    new = {n: file for n, file in files.items() if n not in known}
    return [(len(known), spark.read.schema(schema).parquet(*new.values()), list(new))] if new else []


def run_stream(spark: SparkSession, source_path: str, state: IncrementalRounds, files_per_batch: int | None = None) -> DataFrame:
    """Drain the interview stream through an incremental per-round job and return its table.

    Progress is checkpointed under ``<root>/checkpoint``; a restart resumes after
    the last committed micro-batch, and a micro-batch replayed after a failure is
    skipped or rewritten identically.
    """
    root = state.root
    state.schema = stored_survey_schema(spark, source_path)
    stream = stream_reader(spark, source_path, state.schema, files_per_batch)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: state.process(df, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.scores()


def stream_market_scores(spark: SparkSession, source_path: str, root: str, spec: ScoreSpec = DEFAULT_SPEC,
                         files_per_batch: int | None = None) -> DataFrame:
    """Market scores maintained from the interview stream; equal to ``score_markets`` once drained."""
    return run_stream(spark, source_path, IncrementalScores(spark, root, spec), files_per_batch)
