"""Data-quality views of the survey and of the published archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.functions.expressions import col
from marketscore.operators.columns import column_catalogue, survey_layout
from marketscore.operators.flags import flag_inputs
from marketscore.spec import DEFAULT_SPEC, PILLAR_COLUMNS, WEIGHTS, ScoreSpec


def market_sample_sizes(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, distinct uploads and distinct interviews behind each market, with the dates covered.

    Distinct counts are built bottom-up, each step a hash aggregate combined
    map-side: per market, interview and upload (copies collapse), per market and
    interview, then per market. A market with a third of all rows is spread over
    the first two steps by its interview ids.
    """
    keys = [col(k) for k in spec.keys]
    per_upload = survey.groupBy(*keys, "interview_uuid", "submission_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("collection_date").alias("first"),
        F.max("collection_date").alias("last"),
    )
    per_interview = per_upload.groupBy(*[col(k) for k in spec.keys], "interview_uuid").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("n").alias("n"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_interview.groupBy(*[col(k) for k in spec.keys]).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("n_ids").cast("long").alias("n_submissions"),
        F.count(F.lit(1)).alias("n_interviews"),
        F.min("first").alias("first_collection_date"),
        F.max("last").alias("last_collection_date"),
    )


# Expected answer codes of the select-one questions.
YES_NO_CODES = ("yes", "no", "dont_know", "prefer_not_answer")
STORAGE_CODES = ("own_facility", "market_storage", "no_store_facility_outside", "no_store_at_home", "other",
                 "prefer_not_answer")
AVAILABILITY_CODES = ("available", "limited", "unavailable", "dont_know")


def expected_codes(columns, spec: ScoreSpec = DEFAULT_SPEC) -> dict[str, tuple[str, ...]]:
    """The code list of every select-one question among the columns."""
    layout = survey_layout(columns, spec)
    codes = dict.fromkeys([spec.social_column, spec.volatility_column, *layout.singles], YES_NO_CODES)
    codes[spec.storage_column] = STORAGE_CODES
    return codes | dict.fromkeys([c for _, c in layout.availability], AVAILABILITY_CODES)


def answer_code_audit(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Count answers outside each select-one question's code list, per question and text."""
    answers = F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"),
                 (~col(c).cast("string").isin(list(codes))).alias("unexpected"))
        for c, codes in expected_codes(survey.columns, spec).items()
    ])
    return (
        survey.select(F.inline(answers))
        .where(F.col("unexpected"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


NON_ANSWERS = ("dont_know", "prefer_not_answer")


def enumerator_answer_patterns(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Per enumerator, country and round: how often select-one answers were "don't know" or refused.

    An interviewer whose share stands far above colleagues' in the same round is a
    lead for review. Answers are unpivoted per row and counted map-side, so an
    enumerator with a large share of all interviews is still combined per task.
    """
    layout = survey_layout(survey.columns, spec)
    questions = [spec.social_column, spec.volatility_column, *layout.singles, spec.storage_column,
                 *[c for _, c in layout.availability]]
    answers = F.array(*[col(q).cast("string") for q in questions])
    per_row = survey.select(
        "enumerator_code", "country", "survey_round",
        F.size(F.filter(answers, lambda a: a.isNotNull())).alias("answered"),
        F.size(F.filter(answers, lambda a: a == F.lit(NON_ANSWERS[0]))).alias("dont_know"),
        F.size(F.filter(answers, lambda a: a == F.lit(NON_ANSWERS[1]))).alias("refused"),
    )
    counts = per_row.groupBy("enumerator_code", "country", "survey_round").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("answered").cast("long").alias("n_answers"),
        F.sum("dont_know").cast("long").alias("n_dont_know"),
        F.sum("refused").cast("long").alias("n_prefer_not_answer"),
    )
    return counts.withColumn(
        "non_answer_share",
        F.expr("CASE WHEN n_answers > 0 THEN (n_dont_know + n_prefer_not_answer) / n_answers END"),
    )


# Indicators that lose their value, and with it the market's total, on one missing answer.
STRICT_INDICATORS: dict[str, str] = {
    "physical_access_score": "physical_barrier",
    "physical_roads_access_score": "road_hazard",
    "social_access_score": "social_yes",
    "safety_access_score": "safety_issue",
    "afford_finance_score": "financial_barrier",
    "afford_price_vol_score": "price_volatile",
    "resil_supply_score": "supply_difficulty",
    "infra_facilities_score": "building_hazard",
    "infra_storage_score": "no_market_storage",
}


def null_score_diagnosis(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Markets without a total: which strict indicators are missing and how many rows cause it.

    A strict indicator is missing exactly when one of the market's rows lacks an
    answer it reads, and every other indicator always has a value, so a market's
    total is missing exactly when such a row exists. That makes the diagnosis one
    grouped aggregate over per-row NULL tests rather than a second scoring run.
    """
    layout = survey_layout(survey.columns, spec)
    inputs = flag_inputs(layout, spec)
    missing = {
        name: reduce(lambda a, b: a | b, [col(c).isNull() for c in inputs[flag]])
        for name, flag in STRICT_INDICATORS.items()
    }
    any_missing = reduce(lambda a, b: a | b, missing.values())
    counts = survey.groupBy(*[col(k) for k in spec.keys]).agg(
        F.count_if(any_missing).alias("n_null_answer_rows"),
        *[F.count_if(expr).alias(f"{name}__null") for name, expr in missing.items()],
    )
    names = sorted(STRICT_INDICATORS)
    listed = F.filter(
        F.array(*[F.when(F.col(f"{n}__null") > 0, F.lit(n)) for n in names]), lambda x: x.isNotNull()
    )
    return counts.where(F.col("n_null_answer_rows") > 0).select(
        *[col(k) for k in spec.keys], listed.alias("null_indicators"), "n_null_answer_rows"
    )


def published_score_check(published: DataFrame, weights=None) -> DataFrame:
    """Archive rows whose total disagrees with its pillars, or with a pillar outside its weight."""
    weights = weights or WEIGHTS
    keys = ["country", "survey_round", "state", "county", "location"]
    rows = published.dropDuplicates()
    pillars = [F.col(c) for c in PILLAR_COLUMNS]
    any_null = reduce(lambda a, b: a | b, [p.isNull() for p in pillars])
    total = reduce(lambda a, b: a + b, pillars)
    mfs = F.col("mfs_score")
    mismatch = F.when(any_null, mfs.isNotNull()).otherwise(mfs.isNull() | (F.abs(mfs - total) > F.lit(1e-9)))
    checks = [F.struct(F.lit("total_mismatch").alias("check"), F.lit(None).cast("string").alias("pillar"),
                       mfs.alias("value"), mismatch.alias("failed"))]
    for c in PILLAR_COLUMNS:
        w = weights[c.split("_")[1]]
        checks.append(F.struct(F.lit("pillar_out_of_range").alias("check"), F.lit(c.split("_")[1]).alias("pillar"),
                               F.col(c).alias("value"),
                               F.coalesce((F.col(c) < 0) | (F.col(c) > F.lit(float(w))), F.lit(False)).alias("failed")))
    return (
        rows.select(*keys, F.inline(F.array(*checks)))
        .where(F.col("failed"))
        .drop("failed")
    )


def unlocated_markets(survey: DataFrame, locations: DataFrame) -> DataFrame:
    """Surveyed markets without usable coordinates, and listed points never surveyed.

    Keys compare as exact text; a NULL location matches no location row, which an
    equality join gives by itself.
    """
    key = ["country", "state", "county", "location"]
    surveyed = survey.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("survey_round").alias("n_rounds")
    )
    located = locations.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(*key).distinct()
    listed = locations.select(*key).distinct()
    not_located = surveyed.join(located, key, "left_anti").withColumn("status", F.lit("not_located"))
    not_surveyed = (
        listed.join(surveyed.select(*key), key, "left_anti")
        .withColumn("status", F.lit("not_surveyed"))
        .withColumn("n_rows", F.lit(0).cast("long"))
        .withColumn("n_rounds", F.lit(0).cast("long"))
    )
    cols = key + ["status", "n_rows", "n_rounds"]
    return not_located.select(*cols).unionByName(not_surveyed.select(*cols))


CATALOGUE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("family", T.StringType(), False),
    T.StructField("item", T.StringType(), True),
    T.StructField("position", T.IntegerType(), False),
])


def survey_column_families(spark: SparkSession, columns, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Catalogue of a survey schema: one row per column and scoring family it belongs to."""
    return spark.createDataFrame(column_catalogue(columns, spec), CATALOGUE_SCHEMA)
