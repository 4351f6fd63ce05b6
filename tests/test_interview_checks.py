"""Interview checks, baskets, cleaning and placement against plain Python over the smallest tables."""

import os
from collections import defaultdict
from statistics import median, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketscore import jobs
from marketscore.operators.cleaning import change_log, read_cleaned, repaired_interviews
from marketscore.operators.columns import MissingFamilyError, survey_layout
from marketscore.operators.diagnostics import expected_codes
from marketscore.operators.overlaps import overlapping_interviews
from marketscore.operators.price_checks import price_outliers
from marketscore.plans.placement import market_point_placement
from marketscore.plans.scoring import score_form, score_markets
from marketscore.session import read_table
from marketscore.sources.ingest import ingest_export
from marketscore.sources.survey import read_survey, stored_columns
from marketscore.spec import DEFAULT_SPEC, MARKET_KEYS, ScoreSpec


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def survey(spark, folder):
    return read_survey(spark, folder).cache()


@pytest.fixture(scope="module")
def rows(survey):
    return [r.asDict() for r in survey.collect()]


def current(rows):
    latest = {}
    for r in rows:
        held = latest.get(r["interview_uuid"])
        if held is None or (r["submission_time"], r["submission_id"]) > (held["submission_time"], held["submission_id"]):
            latest[r["interview_uuid"]] = r
    return latest


def test_overlaps_match_brute_force(survey, rows):
    people = defaultdict(list)
    for r in current(rows).values():
        if r["start_time"] < r["end_time"]:
            people[r["enumerator_code"]].append(r)
    want = {}
    for held in people.values():
        for r in held:
            cuts = sorted((max(o["start_time"], r["start_time"]), min(o["end_time"], r["end_time"])) for o in held
                          if o is not r and o["start_time"] < r["end_time"] and o["end_time"] > r["start_time"])
            if cuts:
                covered, until = 0.0, r["start_time"]
                for start, end in cuts:
                    if end > until:
                        covered += (end - max(start, until)).total_seconds()
                        until = end
                want[r["interview_uuid"]] = (len(cuts), pytest.approx(covered))
    assert {r.interview_uuid: (r.n_overlapping, r.overlap_seconds) for r in overlapping_interviews(survey).collect()} == want


def test_price_outliers_match_brute_force(survey, rows):
    groups = defaultdict(list)
    for r in {r["submission_id"]: r for r in rows}.values():
        for item, c in survey_layout(survey.columns).prices:
            if r[c] is not None and 0 < r[c] < float("inf"):
                groups[r["country"], r["survey_round"], item].append((np.log(r[c]), r["submission_id"]))
    want = {}
    for (_, _, item), logs in groups.items():
        if len(logs) > 1:
            mean, deviation = np.mean([x for x, _ in logs]), stdev([float(x) for x, _ in logs])
            want |= {(i, item): pytest.approx((x - mean) / deviation) for x, i in logs
                     if abs(x - mean) > max(3 * deviation, 1e-9)}
    assert {(r.submission_id, r.item): r.z_score for r in price_outliers(survey).collect()} == want
    scaled = survey.withColumn("rice_price_unit_ssp", F.col("rice_price_unit_ssp") * 7)
    assert {(r.submission_id, r.item): r.z_score for r in price_outliers(scaled).collect()} == want


def test_basket_matches_brute_force(spark, folder, survey, rows):
    prices = survey_layout(survey.columns).prices
    found = defaultdict(list)
    for r in rows:
        for item, c in prices:
            if r[c] is not None and r[c] > 0:
                for size in (5, 4, 3, 2):
                    found[(*(r[k] for k in MARKET_KEYS[:size]), item)].append(r[c])
    medians = {k: median(v) for k, v in found.items()}
    want = {}
    for key in {tuple(r[k] for k in MARKET_KEYS) for r in rows}:
        levels, cost = [0] * 4, 0.0
        for item, _ in prices:
            place = next((i for i, size in enumerate((5, 4, 3, 2)) if (*key[:size], item) in medians), None)
            if place is None:
                cost = None
            else:
                levels[place] += 1
                cost = None if cost is None else cost + medians[(*key[: 5 - place], item)]
        want[key] = (None if cost is None else pytest.approx(cost), *levels)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in jobs.market_basket_cost(spark, folder).collect()}
    assert got == want


def test_cleaning_logs_every_change_once(spark, folder, survey, rows, scratch_dir):
    locations = read_table(spark, folder, "market_locations").cache()
    listed = defaultdict(set)
    for r in locations.collect():
        listed[r.country, r.state, r.county].add(r.location)
    kept = current(rows)
    ids = {r["submission_id"] for r in kept.values()}
    want = {(r["submission_id"], None): ("superseded", None, None) for r in rows if r["submission_id"] not in ids}
    for r in kept.values():
        place, near = r["location"], listed[r["country"], r["state"], r["county"]]
        same = {x for x in near if place is not None and x.strip().lower() == place.strip().lower()}
        if place not in near and len(same) == 1:
            want[r["submission_id"], "location"] = ("spelling", place, same.pop())
        for c, codes in expected_codes(survey.columns).items():
            if r[c] is not None and r[c] not in codes and r[c].strip().lower() in codes:
                want[r["submission_id"], c] = ("code", r[c], r[c].strip().lower())
        for _, c in survey_layout(survey.columns).prices:
            if r[c] is not None and not r[c] > 0:
                want[r["submission_id"], c] = ("price", None, None)
    log = jobs.clean_interviews(spark, folder, scratch_dir)
    assert {(r.submission_id, r.column_name): (r.rule, r.old_text, r.new_text) for r in log.collect()} == want
    assert log.where("(rule = 'price') <> (old_number IS NOT NULL)").isEmpty()

    cleaned, _ = read_cleaned(spark, scratch_dir)
    assert cleaned.columns == survey.columns and cleaned.count() == len(kept)
    assert change_log(cleaned, repaired_interviews(cleaned, locations)).isEmpty()


def square(feature, ring, hole, x, y, size, turn=1):
    corners = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)][::turn]
    return [("county", feature, ring, hole, i, *map(float, corner)) for i, corner in enumerate(corners + corners[:1])]


def test_points_are_placed_by_rings_and_holes(spark):
    vertices = square(1, 0, False, 0, 0, 4) + square(1, 1, True, 1, 1, 1, -1) + square(1, 2, False, 10, 0, 1, -1)
    vertices += square(2, 0, False, 3, 3, 4)
    vertices = spark.createDataFrame(vertices, "layer string, feature_id long, ring_id int, is_hole boolean, seq int, x double, y double")
    features = spark.createDataFrame(
        [(1, "county", "A", "s", "one"), (2, "county", "A", "s", "two")],
        "feature_id long, layer string, iso3 string, adm1_name string, adm2_name string")
    points = [(0.5, 0.5), (1.5, 1.5), (10.5, 0.5), (3.5, 3.5), (9.0, 0.5), (None, 1.0), (-3.0, 0.5), (0.5, 0.5)]
    locations = spark.createDataFrame(
        [("A", "s", "one", str(i), x, y) for i, (x, y) in enumerate(points)],
        "country string, state string, county string, location string, x double, y double")
    got = sorted((r.location, r.feature_id or 0, r.status) for r in market_point_placement(locations, features, vertices).collect())
    assert got == [("0", 1, "match"), ("1", 0, "outside"), ("2", 1, "match"), ("3", 1, "match"), ("3", 2, "mismatch"),
                   ("4", 0, "outside"), ("5", 0, "no_point"), ("6", 0, "outside"), ("7", 1, "match")]


def test_placement_matches_brute_force(spark, folder):
    rings = defaultdict(list)
    for r in read_table(spark, folder, "boundary_vertices").where("layer = 'county'").distinct().orderBy("seq").collect():
        rings[r.feature_id, r.ring_id, r.is_hole].append((r.x, r.y))
    want = set()
    for p in read_table(spark, folder, "market_locations").where("x IS NOT NULL AND y IS NOT NULL").collect():
        inside = defaultdict(set)
        for (feature, _, hole), points in rings.items():
            crossed = sum((a[1] > p.y) != (b[1] > p.y) and p.x < a[0] + (p.y - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                          for a, b in zip(points, points[1:] + points[:1]))
            if crossed % 2:
                inside[feature].add(hole)
        want |= {(p.x, p.y, feature) for feature, kinds in inside.items() if kinds == {False}}
    got = jobs.market_point_placement(spark, folder)
    assert {(r.x, r.y, r.feature_id) for r in got.where("feature_id IS NOT NULL").collect()} == want


def test_a_form_is_scored_by_its_own_names(spark, survey):
    spec = ScoreSpec(keys=("country", "survey_round", "adm1", "adm2", "adm3"))
    names = {"region": "adm1", "district": "adm2", "bazaar": "adm3"}
    form = survey.withColumnsRenamed({"state": "region", "county": "district", "location": "bazaar"})
    assert sorted(map(str, map(tuple, score_form(form, spec, names).collect()))) == sorted(
        map(str, map(tuple, score_markets(survey, DEFAULT_SPEC).collect())))
    with pytest.raises(MissingFamilyError):
        score_form(form, ScoreSpec(keys=spec.keys, price_marker="_no_such_price"), names)


def test_ingest_catalogues_columns(spark, folder, scratch_dir):
    export = os.path.join(folder, "vendor_interviews.parquet")
    table = os.path.join(scratch_dir, "vendor_interviews.parquet")
    ingest_export(spark, export, table, os.path.join(scratch_dir, "bad"))
    wider = os.path.join(scratch_dir, "wider")
    more = spark.read.parquet(export).limit(5).withColumns({
        "submission_id": -F.col("submission_id"), "tea_price_unit_ssp": F.lit(3.0)})
    more.write.parquet(wider)
    ingest_export(spark, wider, table, os.path.join(scratch_dir, "bad"))
    assert stored_columns(spark, table).names[-1] == "tea_price_unit_ssp"
    assert "tea_price_unit_ssp" in read_survey(spark, scratch_dir).columns
