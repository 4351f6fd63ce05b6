"""Queries without a reference statement, checked against plain pandas versions."""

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


def restock(stock, duration):
    if pd.isna(stock) or pd.isna(duration):
        return None
    d = stock - duration
    return 3.0 if d > 3 else 2.0 if d > 0 else 1.0 if d == 0 else 0.0


def test_interview_item_measures(spark, odd):
    got = jobs.interview_item_measures(spark, odd).toPandas()
    pdf = read_survey(spark, odd).toPandas()
    items = [c[: -len("_available")] for c in pdf.columns if c.endswith("_available")
             and not any(x in c for x in ("wholesale", "summary", "usd_"))]
    rows = []
    for r in pdf.itertuples(index=False):
        r = r._asdict()
        for item in items:
            stock, duration = r.get(f"{item}_stock_current"), r.get(f"{item}_restock_duration")
            rows.append((r["submission_id"], r["country"], r["survey_round"], r["state"], r["county"], r["location"],
                         item, r.get(f"{item}_available"), r.get(f"{item}_price_unit_ssp"), stock, duration,
                         restock(stock, duration) if f"{item}_stock_current" in r else None))
    expected = pd.DataFrame(rows, columns=list(got.columns))
    assert len(items) == 13
    assert_same_rows(got, expected)


def test_survey_column_families(spark, odd):
    got = jobs.survey_column_families(spark, odd).toPandas()
    counts = got.groupby("family").size().to_dict()
    assert counts == {"physical_option": 6, "safety_option": 4, "financial_option": 4, "supply_option": 4,
                      "payment_option": 4, "availability": 13, "price": 12, "stock": 8, "duration": 8, "single": 3}
    columns = read_survey(spark, odd).columns
    for r in got.itertuples():
        assert columns[r.position] == r.column_name
    sugar = got[(got.family == "duration") & (got.item == "sugar")].column_name.tolist()
    assert sugar == ["sugar_restock_duration"]


def test_pillar_map_layers(spark, odd):
    got = jobs.pillar_map_layers(spark, odd).toPandas()
    overall = jobs.overall_score_map_layer(spark, odd).toPandas()
    assert len(got) == 5 * len(overall)
    maxima = {"accessibility": 25, "availability": 30, "affordability": 15, "resilience": 20, "infrastructure": 10}
    assert set(got.pillar) == set(maxima)
    for r in got.sample(400, random_state=1).itertuples():
        assert r.pillar_max == maxima[r.pillar]
        assert r.title == r.pillar.capitalize() + " Pillar of Market Functionality Score"
        if pd.isna(r.value):
            assert r.outline == "#505050" and pd.isna(r.scale_position)
        else:
            inside = 0 <= r.value <= r.pillar_max
            assert r.out_of_range == (not inside)
            assert (pd.isna(r.scale_position) if not inside else np.isclose(r.scale_position, r.value / r.pillar_max))
        assert r.lab.split("\n")[0] == (r.label if isinstance(r.label, str) else "NA")


def test_neighbour_country_labels(spark, odd):
    got = jobs.neighbour_country_labels(spark, odd).toPandas()
    features = pd.read_parquet(os.path.join(odd, "boundary_features.parquet"))
    vertices = pd.read_parquet(os.path.join(odd, "boundary_vertices.parquet"))
    home_states = features[(features.layer == "state") & (features.iso3 == jobs.HOME_ISO3)].feature_id
    v = vertices[(vertices.layer == "state") & vertices.feature_id.isin(home_states)]
    lo_x, hi_x = v.x.min() - jobs.MAP_PAD, v.x.max() + jobs.MAP_PAD
    lo_y, hi_y = v.y.min() - jobs.MAP_PAD, v.y.max() + jobs.MAP_PAD
    assert len(got) > 0
    assert got.x.between(lo_x, hi_x).all() and got.y.between(lo_y, hi_y).all()
    home = features[(features.layer == "country") & (features.iso3 == jobs.HOME_ISO3)].map_lab.iloc[0]
    assert home not in set(got.map_lab)
    assert got.map_lab.notna().all()
    for r in got.itertuples():
        assert r.location_label == jobs.SHORT_NAMES.get(r.map_lab, r.map_lab)
