"""Streaming and batch-incremental scoring end equal to scoring the whole table."""

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from marketscore import jobs
from marketscore.sources.survey import read_survey
from marketscore.streaming.incremental import IncrementalScores, score_batches, stream_market_scores
from marketscore.streaming import progress
from marketscore.streaming.progress import COUNTED, collection_counts, stream_interview_counts


ROUNDS = ["2024-01", "2024-02"]


def split_export(data_dir, out_dir, parts):
    """Write two rounds of the survey as ``parts`` files in a shuffled order, as uploads would arrive.

    Rounds never affect each other's scores, so two rounds keep the test small
    while still mixing countries, markets and late uploads.
    """
    import pyarrow.compute as pc

    table = pq.read_table(os.path.join(data_dir, "vendor_interviews.parquet"))
    table = table.filter(pc.is_in(table["survey_round"], value_set=pa.array(ROUNDS)))
    order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)
    table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-table.num_rows // parts)
    for p in range(parts):
        pq.write_table(table.slice(p * step, step), os.path.join(out_dir, f"part-{p:03d}.parquet"))
    return out_dir


def test_stream_scores_equal_batch_scores_across_restart(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    source = split_export(data_dir, os.path.join(scratch_dir, "in"), 4)
    staged = os.path.join(scratch_dir, "staged")
    os.makedirs(staged)
    root = os.path.join(scratch_dir, "state")
    files = sorted(os.listdir(source))
    for f in files[:2]:
        os.link(os.path.join(source, f), os.path.join(staged, f))
    stream_market_scores(spark, staged, root, files_per_batch=1)
    for f in files[2:]:
        os.link(os.path.join(source, f), os.path.join(staged, f))
    got = stream_market_scores(spark, staged, root, files_per_batch=1)
    expected = jobs.score_markets(spark, data_dir).where(F.col("survey_round").isin(ROUNDS))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_incremental_batches_and_reruns(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    source = split_export(data_dir, os.path.join(scratch_dir, "in"), 3)
    files = sorted(os.listdir(source))
    batches = [(i, spark.read.schema(read_survey(spark, data_dir).schema).parquet(os.path.join(source, f)))
               for i, f in enumerate(files)]
    root = os.path.join(scratch_dir, "state")
    score_batches(spark, batches[:2], root)
    state = IncrementalScores(spark, root)
    state.process(batches[1][1], 1)  # a rerun of a logged batch changes nothing
    got = score_batches(spark, batches, root)
    expected = jobs.score_markets(spark, data_dir).where(F.col("survey_round").isin(ROUNDS))
    assert_same_rows(got.toPandas(), expected.toPandas())


def test_stream_interview_counts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    source = split_export(data_dir, os.path.join(scratch_dir, "in"), 3)
    got = stream_interview_counts(spark, source, os.path.join(scratch_dir, "state"))
    survey = read_survey(spark, data_dir).where(F.col("survey_round").isin(ROUNDS))
    from marketscore.operators.diagnostics import market_sample_sizes

    keys = ["country", "survey_round", "state", "county", "location"]
    sizes = market_sample_sizes(survey).select(*keys, "n_submissions", "n_interviews")
    latest = survey.groupBy(*keys).agg(F.max("submission_time").alias("last_submission_time"))
    expected = sizes.alias("s").join(
        latest.alias("l"), [F.col(f"s.{k}").eqNullSafe(F.col(f"l.{k}")) for k in keys]
    ).select("s.*", "l.last_submission_time")
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas())
    stored = spark.read.parquet(os.path.join(scratch_dir, "state", "received"))
    assert set(stored.columns) == {*COUNTED, "batch_id"}


def test_interview_counts_hold_few_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(progress, "ROWS_PER_TASK", 100)
    market = [F.lit("x").alias(k) for k in ("country", "survey_round", "state", "county", "location")]
    rows = spark.range(0, 4000, 1, 1).select(
        *market, F.expr("concat('i', id div 2)").alias("interview_uuid"), F.expr("concat('s', id)").alias("submission_id"),
        F.expr("timestamp_seconds(id)").alias("submission_time"),
    )
    counts = collection_counts(rows)
    assert [(r.n_submissions, r.n_interviews) for r in counts.collect()] == [(4000, 2000)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    first = plan.rindex("Exchange hashpartitioning")  # the one nearest to the rows
    assert "interview_uuid" in plan[first:].split("\n")[0] and ", 41)" in plan[first:].split("\n")[0]
    assert "HashAggregate" not in plan[first:]  # no task groups rows before they are spread


def test_streams_and_increments_read_a_table_that_is_cached(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    cached = read_survey(spark, data_dir).cache()
    try:
        cached.count()
        counts = jobs.stream_interview_counts(spark, data_dir, os.path.join(scratch_dir, "counts"))
        assert counts.agg(F.sum("n_interviews")).first()[0] > 0
        scores = jobs.score_markets_incremental(spark, data_dir, os.path.join(scratch_dir, "scores"))
        assert scores.count() == jobs.score_markets(spark, data_dir).count() > 0
    finally:
        cached.unpersist()


def test_jobs_resume_from_their_state_folder(spark, data_root, scratch_dir):
    """A new upload is taken up where the earlier call stopped, in one batch."""
    data_dir = os.path.join(scratch_dir, "data")
    source = os.path.join(data_dir, "vendor_interviews.parquet")
    uploads = split_export(os.path.join(data_root, "odd"), os.path.join(scratch_dir, "in"), 3)
    os.makedirs(source)
    state = os.path.join(scratch_dir, "state")
    for names in (["part-000.parquet"], ["part-001.parquet", "part-002.parquet"]):
        for name in names:
            os.link(os.path.join(uploads, name), os.path.join(source, name))
        got = jobs.stream_interview_counts(spark, data_dir, state)
    batches = spark.read.parquet(os.path.join(state, "batches")).collect()
    assert sorted(r["batch_id"] for r in batches) == [0, 1]
    expected = collection_counts(spark.read.parquet(source))
    assert_same_rows(got.toPandas(), expected.select(*got.columns).toPandas())


def test_restart_reads_files_that_sort_before_finished_ones(spark, data_root, scratch_dir):
    rows = read_survey(spark, os.path.join(data_root, "sf0.001"))
    rounds = [r[0] for r in rows.select("survey_round").distinct().orderBy("survey_round").limit(2).collect()]
    export, state = os.path.join(scratch_dir, "vendor_interviews.parquet"), os.path.join(scratch_dir, "state")
    for name, survey_round in zip("ba", rounds):  # the second delivery sorts first
        part = rows.where(rows.survey_round == survey_round)
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, name))
        os.makedirs(export, exist_ok=True)
        (written,) = [f for f in os.listdir(os.path.join(scratch_dir, name)) if f.endswith(".parquet")]
        shutil.copy(os.path.join(scratch_dir, name, written), os.path.join(export, f"{name}.parquet"))
        got = jobs.score_markets_incremental(spark, scratch_dir, state)
    want = jobs.score_markets(spark, scratch_dir)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert got.select("survey_round").distinct().count() == 2


def test_export_files_are_rescored_together_after_a_stop(spark, data_root, scratch_dir, monkeypatch):
    export, state = os.path.join(scratch_dir, "vendor_interviews.parquet"), os.path.join(scratch_dir, "state")
    uploads = split_export(os.path.join(data_root, "sf0.001"), os.path.join(scratch_dir, "in"), 3)
    os.makedirs(export)
    for name in ("part-001.parquet", "part-002.parquet"):
        os.link(os.path.join(uploads, name), os.path.join(export, name))
    with monkeypatch.context() as stopped:
        stopped.setattr(IncrementalScores, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.score_markets_incremental(spark, scratch_dir, state)
    os.link(os.path.join(uploads, "part-000.parquet"), os.path.join(export, "part-000.parquet"))
    got = jobs.score_markets_incremental(spark, scratch_dir, state)
    assert_same_rows(got.toPandas(), jobs.score_markets(spark, scratch_dir).toPandas())
    assert IncrementalScores(spark, state).updates().select("batch_id").distinct().count() == 1
    got = jobs.score_markets_incremental(spark, scratch_dir, state)  # nothing new
    assert_same_rows(got.toPandas(), jobs.score_markets(spark, scratch_dir).toPandas())
