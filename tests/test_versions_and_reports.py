"""Interview versions, reports and approximate medians against brute-force pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from compare import assert_same_rows
from marketscore import jobs
from marketscore.sources.survey import read_survey


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_repeated_submissions_brute_force(spark, odd):
    got = jobs.repeated_submissions(spark, odd).toPandas()
    pdf = read_survey(spark, odd).toPandas()
    rows = []
    for uuid, g in pdf.groupby("interview_uuid"):
        if g["submission_id"].nunique() < 2:
            continue
        changed = 0
        for c in pdf.columns:
            if c in ("interview_uuid", "submission_id", "submission_time"):
                continue
            values = {None if pd.isna(v) else v for v in g[c]}
            changed += len(values) > 1
        rows.append((uuid, g["submission_id"].nunique(), g["submission_time"].min(), g["submission_time"].max(),
                     changed))
    expected = pd.DataFrame(rows, columns=list(got.columns))
    assert len(expected) > 0
    assert_same_rows(got, expected)


def test_approx_medians_are_within_rank_bounds(spark, odd):
    got = jobs.approx_national_median_prices(spark, odd).toPandas()
    pdf = read_survey(spark, odd).toPandas()
    for r in got.itertuples():
        prices = pdf.loc[(pdf.country == r.country) & (pdf.survey_round == r.survey_round),
                         f"{r.item}_price_unit_ssp"].dropna().to_numpy()
        assert r.n_prices == len(prices)
        if len(prices) == 0:
            assert pd.isna(r.approx_median)
            continue
        assert r.approx_median in set(prices)
        assert (prices <= r.approx_median).mean() >= 0.49
        assert (prices >= r.approx_median).mean() >= 0.49


def test_lowest_scoring_markets_brute_force(spark, odd):
    got = jobs.lowest_scoring_markets(spark, odd).toPandas()
    scores = jobs.score_markets(spark, odd).toPandas().dropna(subset=["mfs_score"])
    scores["_loc_null"] = scores["location"].isna()
    scores = scores.sort_values(["country", "survey_round", "mfs_score", "state", "county", "_loc_null", "location"])
    scores["rank"] = scores.groupby(["country", "survey_round"]).cumcount() + 1
    expected = scores[scores["rank"] <= 5].drop(columns="_loc_null")
    assert_same_rows(got, expected[list(got.columns)])


def test_laws_order_and_doubling(spark, odd):
    survey = read_survey(spark, odd)
    from marketscore.plans.scoring import score_markets

    base = score_markets(survey).toPandas()
    doubled = score_markets(survey.unionByName(survey).repartition(7)).toPandas()
    assert_same_rows(base, doubled)


def test_scaling_prices_by_power_of_two(spark, odd):
    from pyspark.sql import functions as F

    from marketscore.plans.scoring import score_markets

    survey = read_survey(spark, odd)
    scaled = survey.withColumn("rice_price_unit_ssp", F.col("rice_price_unit_ssp") * 8)
    assert_same_rows(score_markets(survey).toPandas(), score_markets(scaled).toPandas())


def test_rounds_are_independent(spark, odd):
    from pyspark.sql import functions as F

    from marketscore.plans.scoring import score_markets

    survey = read_survey(spark, odd)
    one = survey.where(F.col("survey_round") == "2024-03")
    full = score_markets(survey).where(F.col("survey_round") == "2024-03").toPandas()
    assert_same_rows(score_markets(one).toPandas(), full)


def test_county_with_one_market_scores_as_that_market(spark, odd):
    counties = jobs.score_counties(spark, odd).toPandas()
    markets = jobs.score_markets(spark, odd).toPandas()
    single = markets.groupby(["country", "survey_round", "state", "county"], dropna=False).filter(lambda g: len(g) == 1)
    merged = single.drop(columns="location").merge(counties, on=["country", "survey_round", "state", "county"],
                                                   suffixes=("", "_c"))
    assert len(merged) > 0
    for c in ["mfs_score", "mfs_resilience_pillar_score"]:
        a, b = merged[c].to_numpy(dtype=float), merged[c + "_c"].to_numpy(dtype=float)
        assert np.allclose(a, b, equal_nan=True)


def test_market_with_one_vendor_type_scores_as_that_market(spark, odd):
    by_type = jobs.vendor_type_scores(spark, odd).toPandas()
    markets = jobs.score_markets(spark, odd).toPandas()
    keys = ["country", "survey_round", "state", "county", "location"]
    single = by_type.groupby(keys, dropna=False).filter(lambda g: len(g) == 1)
    merged = single.merge(markets, on=keys, suffixes=("", "_m"))
    assert len(merged) > 0
    for c in ["mfs_score", "mfs_availability_pillar_score", "mfs_affordability_pillar_score"]:
        assert np.allclose(merged[c].to_numpy(dtype=float), merged[c + "_m"].to_numpy(dtype=float), equal_nan=True)
