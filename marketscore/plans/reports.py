"""Reports built on the market score table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MARKET = ["country", "survey_round", "state", "county", "location"]


def country_round_summary(scores: DataFrame) -> DataFrame:
    """Per country and round: markets, markets scored, and the spread of their scores."""
    mfs = F.col("mfs_score")
    return scores.groupBy("country", "survey_round").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.count(mfs).alias("n_scored"),
        F.avg(mfs).alias("mean_score"),
        F.min(mfs).alias("min_score"),
        F.max(mfs).alias("max_score"),
        F.count_if(mfs > 100).alias("n_above_100"),
    )


def previous_month(round_col) -> F.Column:
    """``YYYY-MM`` of the month before a ``YYYY-MM`` round; NULL if the round is malformed."""
    year = F.expr("try_cast(substring({0}, 1, 4) AS INT)".format(round_col))
    month = F.expr("try_cast(substring({0}, 6, 2) AS INT)".format(round_col))
    well_formed = F.col(round_col).rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    prev_year = F.when(month == 1, year - 1).otherwise(year)
    prev_month = F.when(month == 1, F.lit(12)).otherwise(month - 1)
    return F.when(well_formed, F.format_string("%04d-%02d", prev_year, prev_month))


def beside_previous_round(table: DataFrame, columns) -> DataFrame:
    """Markets with a row in the calendar month before too: each column, and its earlier value as ``previous_<column>``."""
    # Each row stands in its own round and, as the previous one, in the next; one grouping joins the two.
    next_round = F.date_format(F.add_months(F.to_date(F.concat("survey_round", F.lit("-01"))), 1), "yyyy-MM")
    placed = (
        table.where(previous_month("survey_round").isNotNull())
        .select(
            "country", "state", "county", "location", *columns,
            F.explode(F.array(
                F.struct(F.col("survey_round").alias("at"), F.lit(True).alias("own")),
                F.struct(next_round.alias("at"), F.lit(False).alias("own")),
            )).alias("place"),
        )
        .select("*", F.col("place.at").alias("survey_round"), "place.own")
    )
    return (
        placed.groupBy(*MARKET)
        .agg(
            *[F.max(F.when(F.col("own"), F.col(c))).alias(c) for c in columns],
            *[F.max(F.when(~F.col("own"), F.col(c))).alias(f"previous_{c}") for c in columns],
            F.bool_or("own").alias("now"), F.bool_or(~F.col("own")).alias("before"),
        )
        .where("now AND before").drop("now", "before")
    )


def score_change_between_rounds(scores: DataFrame) -> DataFrame:
    """Each market's score change from the calendar month before; markets absent then have no row."""
    return beside_previous_round(scores, ["mfs_score"]).select(
        *MARKET, previous_month("survey_round").alias("previous_round"), "mfs_score",
        F.col("previous_mfs_score").alias("previous_score"),
        (F.col("mfs_score") - F.col("previous_mfs_score")).alias("change"),
    )


def score_change_drivers(indicators: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Points that every indicator added to or took from a market's score since the calendar month before.

    ``factors`` maps an indicator to the points of the total that one of its own is worth. A contribution
    is NULL when the indicator is missing in either round.
    """
    rows = F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).alias("score"), F.col(f"previous_{c}").alias("previous_score"),
                 ((F.col(c) - F.col(f"previous_{c}")) * factor).alias("contribution"))
        for c, factor in factors.items()
    ])
    return beside_previous_round(indicators, list(factors)).select(*MARKET, F.inline(rows))


def lowest_scoring_markets(scores: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest-scoring markets of each country and round (a top-k report)."""
    order = Window.partitionBy("country", "survey_round").orderBy(
        F.col("mfs_score").asc(), F.col("state").asc(), F.col("county").asc(), F.col("location").asc_nulls_last()
    )
    return (
        scores.where(F.col("mfs_score").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(*MARKET, "mfs_score", F.col("rank").cast("int"))
    )


def market_score_trend(history: DataFrame, months: int = 12) -> DataFrame:
    """Least-squares slope of each market's score, in points per month, up to its last scored round.

    The window is ``months`` calendar months long. Missing months are left out and keep their
    width. A market with fewer than two scores there has no slope.
    """
    market = ["country", "state", "county", "location"]
    month = F.expr("cast(substring(survey_round, 1, 4) as int) * 12 + cast(substring(survey_round, 6, 2) as int)")
    scored = F.col("mfs_score").isNotNull()
    recent = (
        history.withColumn("month", F.when(scored, month))
        .withColumn("last", F.max("month").over(Window.partitionBy(*market)))
        .withColumn("recent", F.when(F.col("month") > F.col("last") - months, F.col("mfs_score")))
    )
    slope = F.regr_slope("recent", F.col("month") - F.col("last"))
    return (
        recent.groupBy(*market)
        .agg(
            F.max(F.when(scored, F.col("survey_round"))).alias("last_round"),
            F.count("recent").alias("n_scored"), slope.alias("slope"),
        )
        .withColumn("slope", F.expr("CASE WHEN n_scored < 2 THEN NULL WHEN abs(slope) <= 1e-9 THEN 0D ELSE slope END"))
        .withColumn("declining", F.col("slope") < 0)
    )
