"""Loading raw interview exports into the survey table, with a quarantine for bad rows.

Rules: the market key must be present (a missing ``location`` is allowed); option
columns hold 0, 1 or nothing; prices, stock and restock days are not negative or
NaN; the round reads ``YYYY-MM``. Accepted rows are stored unchanged, partitioned
by country and round; every broken rule of a row becomes one quarantine row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketscore.functions.expressions import col
from marketscore.operators.columns import option_columns
from marketscore.sources.survey import store_columns, stored_survey_schema
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

ROUND_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def _any(conditions) -> Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def row_problems(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> Column:
    """Array of the rules a row breaks (empty when it is fine)."""
    columns = survey.columns
    families = [spec.physical, spec.safety, spec.financial, spec.supply_chain, spec.payment]
    options = sorted({c for fam in families for c in option_columns(columns, type(fam)(fam.prefix, ()), spec)},
                     key=columns.index)
    numbers = [c for c in columns
               if spec.price_marker in c or c.endswith(spec.stock_suffix) or c.endswith(spec.duration_suffix)]
    checks = {
        "missing_key": _any(col(k).isNull() for k in ("country", "state", "county")),
        "bad_option": _any(F.coalesce(~col(c).isin(0, 1), F.lit(False)) for c in options),
        "negative_number": _any(F.coalesce((col(c) < 0) | F.isnan(col(c)), F.lit(False)) for c in numbers),
        "bad_round": ~F.coalesce(col("survey_round").rlike(ROUND_PATTERN), F.lit(False)),
    }
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
                    lambda x: x.isNotNull())


def quarantine(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct (submission_id, reason) among rows that break a rule."""
    return (
        survey.select("submission_id", "interview_uuid", F.explode(row_problems(survey, spec)).alias("reason"))
        .dropDuplicates(["submission_id", "reason"])
    )


def accepted(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows that break no rule, one per submission_id, values unchanged."""
    return survey.where(F.size(row_problems(survey, spec)) == 0).dropDuplicates(["submission_id"])


def _stored(spark: SparkSession, path: str, columns) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException:
        return None


def ingest_export(spark: SparkSession, export_path: str, table_path: str, quarantine_path: str,
                  spec: ScoreSpec = DEFAULT_SPEC) -> None:
    """Load one export: accepted rows into the survey table, the rest into the quarantine.

    The export is read with all its columns. Submission ids already stored are
    skipped and only new rows are appended, so rerunning an export after a stop
    writes every submission_id at most once and never rewrites stored rows. New columns enter
    the table's catalogue before their first rows are written.
    """
    export = spark.read.schema(stored_survey_schema(spark, export_path, spec)).parquet(export_path)
    good = accepted(export, spec)
    stored = _stored(spark, table_path, ["submission_id"])
    if stored is not None:
        good = good.join(stored, "submission_id", "left_anti")
    store_columns(spark, table_path, stored_survey_schema(spark, table_path, spec) if stored is not None else export.schema)
    store_columns(spark, table_path, export.schema)
    good.write.mode("append").partitionBy("country", "survey_round").parquet(table_path)
    bad = quarantine(export, spec)
    stored_bad = _stored(spark, quarantine_path, ["submission_id", "reason"])
    if stored_bad is not None:
        bad = bad.join(stored_bad, ["submission_id", "reason"], "left_anti")
    bad.write.mode("append").partitionBy("reason").parquet(quarantine_path)
