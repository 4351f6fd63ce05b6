"""Clean the raw interviews before scoring, with a log of everything that was removed or changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscore.functions.expressions import col
from marketscore.operators.columns import survey_layout
from marketscore.operators.diagnostics import expected_codes
from marketscore.operators.versions import current_versions
from marketscore.sources.versioned import latest_version, next_version_path
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

AREA = ["country", "state", "county"]
CHANGE = "submission_id", "column_name", "rule", "old_text", "new_text", "old_number"


def _loose(text: Column) -> Column:
    """A text without outer white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def repaired_interviews(survey: DataFrame, locations: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """The current upload of every interview, repaired, with its ``changes`` as an array.

    - ``spelling``: a location that the market list has only in one other spelling takes that one.
      Spellings are the same if only case and outer white space differ.
    - ``code``: an answer outside its question's code list takes the code that it spells loosely.
    - ``price``: a price that is NaN, zero or negative becomes NULL.

    Everything else stays. Repaired values need no further repair.
    """
    spelt = locations.groupBy(*AREA, _loose(F.col("location")).alias("loose")).agg(
        F.min("location").alias("spelling"), F.max("location").alias("last")
    ).where("spelling = last").withColumnsRenamed({k: f"listed_{k}" for k in AREA})
    rows = current_versions(survey)
    same = [col(k) == col(f"listed_{k}") for k in AREA] + [_loose(col("location")) == F.col("loose")]
    rows = rows.join(spelt, same, "left")

    repairs: dict[str, tuple[str, Column, Column]] = {
        "location": ("spelling", F.col("spelling") != col("location"), F.col("spelling"))
    }
    for name, codes in expected_codes(survey.columns, spec).items():
        repairs[name] = ("code", ~col(name).isin(list(codes)) & _loose(col(name)).isin(list(codes)), _loose(col(name)))
    for _, name in survey_layout(survey.columns, spec).prices:
        repairs[name] = ("price", F.isnan(col(name)) | (col(name) <= 0), F.lit(None).cast("double"))

    def change(name: str) -> Column:
        rule, broken, value = repairs[name]
        number = rule == "price"
        return F.when(broken, F.struct(
            F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
            (F.lit(None).cast("string") if number else col(name)).alias("old_text"),
            (F.lit(None).cast("string") if number else value).alias("new_text"),
            (col(name) if number else F.lit(None)).cast("double").alias("old_number"),
        ))

    values = [F.when(repairs[c][1], repairs[c][2]).otherwise(col(c)).alias(c) if c in repairs else col(c) for c in survey.columns]
    changes = F.filter(F.array(*map(change, repairs)), lambda x: x.isNotNull())
    return rows.select(*values, changes.alias("changes"))


def change_log(survey: DataFrame, repaired: DataFrame) -> DataFrame:
    """One row per removed upload (rule ``superseded``) and per changed value of the kept ones."""
    current = repaired.select("submission_id").hint("merge")  # as many as interviews: too many to send to every task
    old = survey.select("submission_id").distinct().join(current, "submission_id", "left_anti")
    nothing = {name: F.lit(None).cast("double" if name == "old_number" else "string") for name in CHANGE[1:]}
    return old.withColumns({**nothing, "rule": F.lit("superseded")}).select(*CHANGE).unionByName(
        repaired.select("submission_id", F.inline("changes"))
    )


def write_cleaned(spark: SparkSession, survey: DataFrame, locations: DataFrame, root: str,
                  spec: ScoreSpec = DEFAULT_SPEC) -> None:
    """Store the cleaned interviews and their change log below ``root`` as one new version.

    The log is written last and from the stored interviews, so the two always agree; a version counts once
    its log is finished. A rerun adds an equal version.
    """
    log = next_version_path(spark, f"{root}/changes")
    interviews = log.replace("/changes/", "/interviews/")
    repaired_interviews(survey, locations, spec).write.mode("overwrite").parquet(interviews)
    change_log(survey, spark.read.parquet(interviews)).write.mode("overwrite").parquet(log)


def read_cleaned(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The cleaned interviews and the change log of the newest finished version below ``root``."""
    log = latest_version(spark, f"{root}/changes")
    if log is None:
        raise FileNotFoundError(f"no finished version in {root}")
    return spark.read.parquet(log.replace("/changes/", "/interviews/")).drop("changes"), spark.read.parquet(log)
