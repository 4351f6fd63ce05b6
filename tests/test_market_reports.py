"""Score bounds, change drivers and nearest markets against plain Python and their own laws."""

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from marketscore import jobs
from marketscore.operators.diagnostics import expected_codes
from marketscore.operators.columns import survey_layout
from marketscore.operators.flags import flag_inputs
from marketscore.plans.nearest import nearest_working_market
from marketscore.plans.score_range import possible_score_range
from marketscore.plans.scoring import score_markets
from marketscore.sources.survey import read_survey
from marketscore.spec import DEFAULT_SPEC, MARKET_KEYS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_drivers_add_up_to_the_change(spark, folder):
    parts = {}
    for r in jobs.score_change_drivers(spark, folder).collect():
        parts.setdefault(tuple(r[k] for k in MARKET_KEYS), []).append(r.contribution)
    changes = {tuple(r[k] for k in MARKET_KEYS): r.change for r in jobs.score_change_between_rounds(spark, folder).collect()}
    assert changes and parts.keys() == changes.keys()
    for market, change in changes.items():
        assert len(parts[market]) == 14
        if change is None:
            assert None in parts[market]
        else:
            assert sum(parts[market]) == pytest.approx(change, abs=1e-9)


def test_bounds_enclose_the_score(spark, folder):
    rows = jobs.possible_score_range(spark, folder).collect()
    assert len(rows) == jobs.score_markets(spark, folder).count()
    for r in rows:
        assert r.score_low <= r.score_high
        assert r.mfs_score is None or r.score_low == r.score_high == r.mfs_score


def test_bounds_match_every_way_to_fill_in_answers(spark):
    survey = read_survey(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    scored = score_markets(survey).where("mfs_score IS NOT NULL").orderBy(*MARKET_KEYS).first()
    market = survey.where(" AND ".join(f"{k} <=> '{scored[k]}'" for k in MARKET_KEYS))
    first = F.col("submission_id") == market.agg(F.min("submission_id")).first()[0]
    layout = survey_layout(survey.columns)
    inputs = flag_inputs(layout)
    blanks = [*inputs["physical_barrier"][:2], inputs["social_yes"][0], inputs["no_market_storage"][0]]
    codes = expected_codes(survey.columns, DEFAULT_SPEC)
    ways = itertools.product(*[[F.lit(v) for v in sorted(codes.get(c, (0, 1)))] for c in blanks])
    fields = [f"fill_{i}" for i in range(len(blanks))]
    every = (
        market.withColumn("way", F.explode(F.array(*[F.struct(*[v.alias(f) for v, f in zip(way, fields)]) for way in ways])))
        .withColumns({c: F.when(first, F.col(f"way.{f}")).otherwise(F.col(c)) for c, f in zip(blanks, fields)})
        .withColumn("location", F.col("way").cast("string")).drop("way")
    )
    totals = [r.mfs_score for r in score_markets(every).collect()]
    blank = market.withColumns({c: F.when(~first, F.col(c)) for c in blanks})
    got = possible_score_range(blank).first()
    assert got.mfs_score is None
    # Copies of a market leave its price baseline as it is.
    assert (got.score_low, got.score_high) == (min(totals), max(totals))


def distance(a, b):
    (x, y), (to_x, to_y) = (map(math.radians, p) for p in (a, b))
    h = math.sin((to_y - y) / 2) ** 2 + math.cos(y) * math.cos(to_y) * math.sin((to_x - x) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def check_nearest(spark, scores, locations):
    points = {}
    for r in locations.collect():
        if None not in (r.x, r.y, r.location) and not math.isnan(r.x + r.y):
            points.setdefault((r.country, r.state, r.county, r.location), set()).add((r.x, r.y))
    rows = scores.collect()
    got = {tuple(r[k] for k in MARKET_KEYS): r for r in nearest_working_market(scores, locations).collect()}
    poor = [r for r in rows if r.mfs_score is not None and r.mfs_score < 50]
    assert len(got) == len(poor)
    place = lambda r: (r.country, r.state, r.county, r.location)
    for r in poor:
        near = [
            (distance(p, q), o.state, o.county, o.location, o.mfs_score)
            for o in rows if o.mfs_score is not None and o.mfs_score >= 50
            and (o.country, o.survey_round) == (r.country, r.survey_round)
            for p in points.get(place(r), ()) for q in points.get(place(o), ())
        ]
        found = got[tuple(r[k] for k in MARKET_KEYS)]
        if near:
            best = min(near)
            assert found.distance_km == pytest.approx(best[0], abs=1e-6)
            tied = [x[1:] for x in near if x[0] <= best[0] + 1e-6]
            assert (found.nearest_state, found.nearest_county, found.nearest_location, found.nearest_score) in tied
        else:
            assert found.distance_km is found.nearest_state is found.nearest_score is None


def test_nearest_working_markets_match_brute_force(spark, folder):
    scores = jobs.publish_scores_archive(spark, folder).cache()
    check_nearest(spark, scores, spark.read.parquet(f"{folder}/market_locations.parquet"))


def test_nearest_working_markets_around_the_globe(spark):
    # Made-up markets: on both sides of the date line, at a pole, tied, in two places, and without a point.
    places = [("a", 179.9, 0.0, 10.0), ("b", -179.9, 0.0, 90.0), ("c", 0.0, 90.0, 10.0), ("d", 120.0, 89.0, 60.0),
              ("e", 10.0, 10.0, 10.0), ("f", 10.0, 10.5, 70.0), ("g", 10.0, 9.5, 70.0), ("h", None, 1.0, 10.0),
              ("i", 40.0, -60.0, 10.0), ("i", 11.0, 10.5, 10.0)]
    locations = spark.createDataFrame([("X", "s", "c", n, x, y) for n, x, y, _ in places],
                                      "country string, state string, county string, location string, x double, y double")
    scores = spark.createDataFrame(
        sorted({("X", "2024-01", "s", "c", n, v) for n, _, _, v in places}) + [("X", "2024-01", "s", "c", None, 10.0), ("Y", "2024-01", "s", "c", "a", 10.0)],
        "country string, survey_round string, state string, county string, location string, mfs_score double")
    check_nearest(spark, scores, locations)
    got = {r.location: r.nearest_location for r in nearest_working_market(scores, locations).where("country = 'X'").collect()}
    assert got == {"a": "b", "c": "d", "e": "f", "h": None, "i": "f", None: None}
    assert nearest_working_market(scores.limit(0), locations).count() == 0
