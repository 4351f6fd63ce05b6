"""Edge cases of ties, missing prices, restock medians, NULL keys and label text."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketscore.operators.indicators import item_availability, price_level, restock_resilience
from marketscore.plans.map_layers import clean_market_label, overall_score_map_layer, score_label
from marketscore.plans.scoring import score_markets

KEYS = ["country", "survey_round", "state", "county", "location"]


def survey_of(spark, columns, rows, location="m"):
    schema = T.StructType([T.StructField(k, T.StringType()) for k in KEYS]
                          + [T.StructField(n, t) for n, t in columns])
    return spark.createDataFrame([("X", "2024-01", "s", "c", location) + tuple(r) for r in rows], schema)


def full_form(spark, rows):
    """A one-item survey form with every family present; ``rows`` override per-vendor values."""
    columns = [
        ("accessibility_physical_curfew", T.IntegerType()),
        ("accessibility_physical_hazardous_roads", T.IntegerType()),
        ("accessibility_physical_hazardous_buildings", T.IntegerType()),
        ("accessibility_social_access", T.StringType()),
        ("accessibility_safety_theft", T.IntegerType()),
        ("rice_available", T.StringType()),
        ("rice_price_unit_ssp", T.DoubleType()),
        ("affordability_financial_no_credit", T.IntegerType()),
        ("affordability_price_volatility", T.StringType()),
        ("rice_stock_current", T.DoubleType()),
        ("rice_restock_duration", T.DoubleType()),
        ("food_supplier_local_single", T.StringType()),
        ("resilience_supply_chain_transport", T.IntegerType()),
        ("infrastructure_storage", T.StringType()),
        ("modalities_which_mobile_money", T.IntegerType()),
    ]
    base = dict(accessibility_physical_curfew=0, accessibility_physical_hazardous_roads=0,
                accessibility_physical_hazardous_buildings=0, accessibility_social_access="no",
                accessibility_safety_theft=0, rice_available="available", rice_price_unit_ssp=10.0,
                affordability_financial_no_credit=0, affordability_price_volatility="no",
                rice_stock_current=5.0, rice_restock_duration=1.0, food_supplier_local_single="no",
                resilience_supply_chain_transport=0, infrastructure_storage="own_facility",
                modalities_which_mobile_money=1)
    schema = T.StructType([T.StructField(k, T.StringType()) for k in KEYS]
                          + [T.StructField(n, t) for n, t in columns])
    data = []
    for r in rows:
        values = dict(base, **r)
        data.append(tuple(values.pop(k, d) for k, d in zip(KEYS, ("X", "2024-01", "s", "c", "m")))
                    + tuple(values[n] for n, _ in columns))
    return spark.createDataFrame(data, schema)


def test_unknown_code_wins_a_tie_and_scores_nothing(spark):
    survey = full_form(spark, [{"rice_available": "dont_know"}, {"rice_available": "limited"}])
    assert item_availability(survey).first()["availability_score"] == 0.0


def test_market_without_prices_scores_six(spark):
    survey = full_form(spark, [{"location": "a", "rice_price_unit_ssp": None}, {"location": "b"}])
    got = {r["location"]: (r["afford_price_sum"], r["afford_price_score"]) for r in price_level(survey).collect()}
    assert got["a"] == (0.0, 6.0)


def test_restock_takes_the_median_of_points(spark):
    survey = full_form(spark, [{"rice_stock_current": 0.0, "rice_restock_duration": 10.0},
                               {"rice_stock_current": 5.0, "rice_restock_duration": 1.0}])
    assert restock_resilience(survey).first()["resil_restock_score"] == 1.5


def test_null_locations_form_one_market(spark):
    survey = full_form(spark, [{"location": None}, {"location": None}, {"location": "m"}])
    got = score_markets(survey).collect()
    assert len(got) == 2
    assert sorted((r["location"] is None) for r in got) == [False, True]


@pytest.mark.parametrize("location,label", [
    ("a_b_c", "a b_c"), ("Kol Town", "Kol"), ("Town Town", "Town"), ("Kol_Town Town", "Kol Town"),
    ("Sana'a-Ré", "Sana'a-Ré"), ("Old$1_x", "Old$1 x"),
])
def test_first_match_label_cleaning(spark, location, label):
    df = spark.createDataFrame([(location,)], "location string")
    assert df.select(clean_market_label(F.col("location")).alias("l")).first()["l"] == label


@pytest.mark.parametrize("value,text", [
    (25.0, "25"), (13.25, "13.2"), (13.35, "13.4"), (0.04, "0"), (None, "NA"), (81.0588235294, "81.1"), (100.0, "100"),
])
def test_score_label_text(spark, value, text):
    df = spark.createDataFrame([("Kol", value)], "label string, v double")
    got = df.select(score_label(F.col("label"), F.col("v")).alias("t")).first()["t"]
    assert got == "Kol\n" + text


def test_unlocated_market_keeps_its_row(spark):
    scores = spark.createDataFrame(
        [("X", "2024-01", "s", "c", "nowhere", 10.0, 5.0, 5.0, 3.0, 2.0, 25.0)],
        "country string, survey_round string, state string, county string, location string, "
        "mfs_accessibility_pillar_score double, mfs_availability_pillar_score double, "
        "mfs_affordability_pillar_score double, mfs_resilience_pillar_score double, "
        "mfs_infrastructure_pillar_score double, mfs_score double")
    locations = spark.createDataFrame([("X", "s", "c", "elsewhere", "E", 1.0, 2.0)],
                                      "country string, state string, county string, location string, "
                                      "label string, x double, y double")
    row = overall_score_map_layer(scores, locations).first()
    assert row["x"] is None and row["label"] is None
    assert row["lab_mfs"] == "NA\n25"
    assert row["scale_position"] == 0.25 and row["outline"] == "#FFFFFF" and row["out_of_range"] is False


def test_jobs_read_the_columns_the_survey_has(spark, data_root, scratch_dir):
    from marketscore import jobs
    from marketscore.operators.columns import MissingFamilyError
    from marketscore.sources.ingest import ingest_export

    survey = spark.read.parquet(f"{data_root}/sf0.001/vendor_interviews.parquet")
    more = f"{scratch_dir}/more"
    survey.withColumn("tea_price_unit_ssp", F.lit(4.0)).withColumn("tea_colour", F.lit("green")).write.parquet(
        f"{more}/vendor_interviews.parquet"
    )
    tea = jobs.national_median_prices(spark, more).where("item = 'tea'").collect()
    assert tea and {r.national_median for r in tea} == {4.0}
    ingest_export(spark, f"{more}/vendor_interviews.parquet", f"{scratch_dir}/table", f"{scratch_dir}/bad")
    assert "tea_colour" in spark.read.parquet(f"{scratch_dir}/table").columns

    less = f"{scratch_dir}/less"
    survey.drop(*[c for c in survey.columns if c.endswith("_stock_current")]).write.parquet(f"{less}/vendor_interviews.parquet")
    with pytest.raises(MissingFamilyError):
        jobs.restock_resilience(spark, less)


def test_score_csv_keeps_empty_and_two_line_names(spark, scratch_dir):
    from marketscore.sources.exports import read_scores_csv, score_schema, write_scores_csv

    rows = [("A", "2024-01", "", "x\ny", None, 1.0, 2.0, None, 4.0, 5.0, None)]
    write_scores_csv(spark.createDataFrame(rows, score_schema()), f"{scratch_dir}/csv")
    assert [tuple(r) for r in read_scores_csv(spark, f"{scratch_dir}/csv").collect()] == rows


def test_score_change_joins_neighbouring_months(spark):
    from marketscore.plans.reports import score_change_between_rounds

    rows = [("A", r, "s", "c", None, v) for r, v in
            [("2023-12", 50.0), ("2024-01", 60.0), ("2024-03", 10.0), ("2024-04", None), ("bad", 1.0)]]
    scores = spark.createDataFrame(rows, "country string, survey_round string, state string, county string, location string, mfs_score double")
    got = {tuple(r)[1:2] + tuple(r)[5:] for r in score_change_between_rounds(scores).collect()}
    assert got == {("2024-01", "2023-12", 60.0, 50.0, 10.0), ("2024-04", "2024-03", None, 10.0, None)}


def test_trend_is_the_slope_over_the_last_twelve_months(spark):
    from marketscore.plans.reports import market_score_trend

    rows = [("A", r, "s", "c", m, v) for m, r, v in [
        ("old", "2023-01", 0.0), ("old", "2024-01", 60.0), ("old", "2024-03", 56.0), ("old", "2024-12", 38.0), ("old", "2025-01", None),
        (None, "2024-01", 5.0), (None, "2024-02", 5.0), ("one", "2024-01", 5.0), ("never", "2024-01", None)]]
    history = spark.createDataFrame(rows, "country string, survey_round string, state string, county string, location string, mfs_score double")
    got = {r.location: tuple(r)[4:] for r in market_score_trend(history).collect()}
    assert got["old"][:2] == ("2024-12", 3) and got["old"][2] == pytest.approx(-2.0) and got["old"][3]
    assert got[None] == ("2024-02", 2, 0.0, False)
    assert got["one"] == ("2024-01", 1, None, None) and got["never"] == (None, 0, None, None)


def test_located_scores_carry_six_labels(spark):
    from marketscore.plans.map_layers import located_market_scores
    from marketscore.sources.exports import score_schema

    scores = spark.createDataFrame(
        [("A", "2024-01", "s", "c", "Varkal Main Town", 25.0, 1.25, None, 4.0, 5.0, None), ("A", "2024-01", "s", "c", "gone", *[1.0] * 6)],
        score_schema())
    places = spark.createDataFrame([("A", "s", "c", "Varkal Main Town", 1.0, 2.0)],
                                   "country string, state string, county string, location string, x double, y double")
    found, lost = sorted(located_market_scores(scores, places).collect(), key=lambda r: r.x is None)
    assert (found.label, found.lab_mfs, found.lab_access) == ("Varkal-Main", "Varkal-Main\nNA", "Varkal-Main\n25")
    assert (lost.x, lost.label, lost.lab_infra) == (None, None, "NA\n1")
