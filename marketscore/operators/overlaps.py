"""Interviews of one enumerator that overlap in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscore.operators.versions import current_versions

ENUMERATOR = "enumerator_code"


def overlapping_interviews(survey: DataFrame) -> DataFrame:
    """Current interviews that overlap others of their enumerator: how many, and for how long.

    An interview lasts from its start up to, but not including, its end; one that doesn't end after it
    starts is ignored. ``overlap_seconds`` is how much of its own time others cover; a
    moment covered by several counts once.

    A sweep over each enumerator's starts and ends replaces comparing pairs. Up to any moment it keeps
    the number of interviews begun and ended and the time during which at least two were running. The
    differences between an interview's end and start give both results.
    """
    rows = current_versions(
        survey.select("interview_uuid", "submission_id", "submission_time", ENUMERATOR, "start_time", "end_time")
    ).where("start_time < end_time")
    moments = (
        rows.select(ENUMERATOR, F.inline(F.expr(
            "array(struct(unix_micros(start_time) AS moment, 1L AS begun, 0L AS ended),"
            " struct(unix_micros(end_time) AS moment, 0L AS begun, 1L AS ended))")))
        .groupBy(ENUMERATOR, "moment").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    )
    order = Window.partitionBy(ENUMERATOR).orderBy("moment")
    running = (
        moments.withColumn("all_begun", F.sum("begun").over(order)).withColumn("all_ended", F.sum("ended").over(order))
        .withColumn("next", F.lead("moment").over(order))
        .withColumn("shared", F.expr("if(all_begun - all_ended > 1, next - moment, 0L)"))
        .withColumn("shared_before", F.sum("shared").over(order) - F.col("shared"))
        # begun before this moment, and ended by it
        .select(ENUMERATOR, "moment", (F.col("all_begun") - F.col("begun")).alias("begun_before"), "all_ended", "shared_before")
    )

    def at(time: str) -> DataFrame:
        return running.select(
            F.col(ENUMERATOR).alias(f"{time}_enumerator"), F.timestamp_micros("moment").alias(f"{time}_moment"),
            *[F.col(c).alias(f"{time}_{c}") for c in ("begun_before", "all_ended", "shared_before")],
        )

    for time in ("start", "end"):
        same = F.col(ENUMERATOR).eqNullSafe(F.col(f"{time}_enumerator")) & (F.col(f"{time}_time") == F.col(f"{time}_moment"))
        rows = rows.join(at(time), same)
    return rows.select(
        "interview_uuid", ENUMERATOR, "start_time", "end_time",
        F.expr("end_begun_before - start_all_ended - 1").alias("n_overlapping"),
        F.expr("(end_shared_before - start_shared_before) / 1e6D").alias("overlap_seconds"),
    ).where("n_overlapping > 0")
