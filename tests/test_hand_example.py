"""A two-market survey worked out by hand from the scoring rules.

Market A has four vendors and market B two; there are two priced items (N = 2)
and one stocked item (S = 1). Every indicator is exercised, including ties,
NULL answers and the unclamped resilience denominator.
"""

import pytest
from pyspark.sql import types as T

from marketscore.operators.indicators import market_indicator_table
from marketscore.plans.scoring import score_markets, score_markets_attainable

COLUMNS = [
    ("accessibility_physical_curfew", T.IntegerType()),
    ("accessibility_physical_hazardous_roads", T.IntegerType()),
    ("accessibility_physical_hazardous_buildings", T.IntegerType()),
    ("accessibility_social_access", T.StringType()),
    ("accessibility_safety_theft", T.IntegerType()),
    ("rice_available", T.StringType()),
    ("soap_available", T.StringType()),
    ("rice_price_unit_ssp", T.DoubleType()),
    ("soap_price_unit_ssp", T.DoubleType()),
    ("affordability_financial_no_credit", T.IntegerType()),
    ("affordability_price_volatility", T.StringType()),
    ("rice_stock_current", T.DoubleType()),
    ("rice_duration", T.DoubleType()),
    ("food_supplier_local_single", T.StringType()),
    ("food_supplier_imported_single", T.StringType()),
    ("nfi_supplier_single", T.StringType()),
    ("resilience_supply_chain_transport", T.IntegerType()),
    ("infrastructure_storage", T.StringType()),
    ("modalities_which_mobile_money", T.IntegerType()),
]

A = [
    (1, 0, 0, "no", 0, "available", "unavailable", 100.0, 10.0, 1, "yes", 10.0, 2.0, "yes", "yes", "yes", 0, "own", 1),
    (0, 0, 1, "no", 0, "limited", "unavailable", 100.0, 10.0, 0, "yes", 5.0, 3.0, "no", "no", "yes", 0, "own", 1),
    (0, 0, 1, "yes", 0, "limited", "limited", 120.0, None, 0, "no", 3.0, 3.0, "no", None, "yes", 0, "other", None),
    (0, 0, 0, "no", 0, "available", None, 80.0, None, 0, "no", 1.0, 4.0, "no", None, "no", 0, "own", 0),
]
B = [
    (0, 1, 0, "no", 0, "unavailable", None, 200.0, 30.0, 0, "no", None, 1.0, "yes", None, "no", 1, "own", 1),
    (0, 0, 0, None, 1, "limited", None, 220.0, 50.0, 0, "no", None, 1.0, "yes", None, "no", 1, "own", 1),
]


@pytest.fixture(scope="module")
def survey(spark):
    schema = T.StructType(
        [T.StructField(k, T.StringType()) for k in ("country", "survey_round", "state", "county", "location")]
        + [T.StructField(name, dtype) for name, dtype in COLUMNS]
    )
    rows = [("X", "2024-01", "s", "c", "A") + r for r in A] + [("X", "2024-01", "s", "c", "B") + r for r in B]
    return spark.createDataFrame(rows, schema)


def by_location(df):
    return {r["location"]: r.asDict() for r in df.collect()}


def test_indicators(survey):
    got = by_location(market_indicator_table(survey))
    a, b = got["A"], got["B"]
    assert (a["physical_access_score"], b["physical_access_score"]) == (2.0, 8.0)
    assert (a["physical_roads_access_score"], b["physical_roads_access_score"]) == (4.0, 0.0)
    assert a["social_access_score"] == 0.0 and b["social_access_score"] is None
    assert (a["safety_access_score"], b["safety_access_score"]) == (3.0, 0.0)
    assert (a["availability_score"], b["availability_score"]) == (3.0, 2.0)
    assert (a["afford_price_sum"], b["afford_price_sum"]) == (2.0, -4.0)
    assert (a["afford_price_score"], b["afford_price_score"]) == (9.0, 0.0)
    assert (a["afford_finance_score"], b["afford_finance_score"]) == (3.0, 9.0)
    assert (a["afford_price_vol_score"], b["afford_price_vol_score"]) == (0.0, 6.0)
    assert (a["resil_restock_score"], b["resil_restock_score"]) == (1.5, 0.0)
    assert (a["food_supplier_local_single"], a["food_supplier_imported_single"], a["nfi_supplier_single"]) == (3.0, 2.0, 1.0)
    assert (b["food_supplier_local_single"], b["food_supplier_imported_single"], b["nfi_supplier_single"]) == (0.0, None, 3.0)
    assert (a["resil_supply_diverse_score"], b["resil_supply_diverse_score"]) == (6.0, 3.0)
    assert (a["resil_supply_score"], b["resil_supply_score"]) == (12.0, 0.0)
    assert (a["infra_facilities_score"], b["infra_facilities_score"]) == (0.0, 4.0)
    assert (a["infra_storage_score"], b["infra_storage_score"]) == (1.0, 3.0)
    assert (a["infra_payment_score"], b["infra_payment_score"]) == (1.0, 3.0)


def test_scores(survey):
    got = by_location(score_markets(survey))
    a, b = got["A"], got["B"]
    assert a["mfs_accessibility_pillar_score"] == pytest.approx(13.235294, abs=1e-6)
    assert a["mfs_availability_pillar_score"] == pytest.approx(15)
    assert a["mfs_affordability_pillar_score"] == pytest.approx(6.666667, abs=1e-6)
    assert a["mfs_resilience_pillar_score"] == pytest.approx(130)
    assert a["mfs_infrastructure_pillar_score"] == pytest.approx(2)
    assert a["mfs_score"] == pytest.approx(166.901961, abs=1e-6)
    assert b["mfs_accessibility_pillar_score"] is None
    assert b["mfs_availability_pillar_score"] == pytest.approx(10)
    assert b["mfs_affordability_pillar_score"] == pytest.approx(8.333333, abs=1e-6)
    assert b["mfs_resilience_pillar_score"] == pytest.approx(20)
    assert b["mfs_infrastructure_pillar_score"] == pytest.approx(10)
    assert b["mfs_score"] is None


def test_attainable_scores(survey):
    got = by_location(score_markets_attainable(survey))
    assert got["A"]["mfs_resilience_pillar_score"] == pytest.approx(16.25)
    assert got["A"]["mfs_score"] == pytest.approx(53.151961, abs=1e-6)
    assert got["B"]["mfs_resilience_pillar_score"] == pytest.approx(2.5)
    assert got["B"]["mfs_score"] is None
