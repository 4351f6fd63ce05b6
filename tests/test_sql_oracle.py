"""Every job with a reference statement returns the same rows as DuckDB over the same tables.

Runs on the small folder and on the folder of odd rows (NULL keys, repeated rows,
unexpected answer codes).
"""

import os

import pytest

from compare import assert_same_rows, duckdb_over
from marketscore import jobs
from marketscore.operators import diagnostics_sql as D
from marketscore.plans import geometry_sql as G
from marketscore.plans import map_layers_sql as M
from marketscore.plans import reports_sql as R
from marketscore.plans import scoring_sql as S

SURVEY = ["vendor_interviews"]
CASES = {
    "physical_access": (S.PHYSICAL_ACCESS_SQL, SURVEY),
    "road_access": (S.ROAD_ACCESS_SQL, SURVEY),
    "social_access": (S.SOCIAL_ACCESS_SQL, SURVEY),
    "safety_access": (S.SAFETY_ACCESS_SQL, SURVEY),
    "financial_access": (S.FINANCIAL_ACCESS_SQL, SURVEY),
    "price_volatility": (S.PRICE_VOLATILITY_SQL, SURVEY),
    "item_availability": (S.ITEM_AVAILABILITY_SQL, SURVEY),
    "price_level": (S.PRICE_LEVEL_SQL, SURVEY),
    "restock_resilience": (S.RESTOCK_RESILIENCE_SQL, SURVEY),
    "supplier_diversity": (S.SUPPLIER_DIVERSITY_SQL, SURVEY),
    "supply_chain": (S.SUPPLY_CHAIN_SQL, SURVEY),
    "market_facilities": (S.MARKET_FACILITIES_SQL, SURVEY),
    "storage_access": (S.STORAGE_ACCESS_SQL, SURVEY),
    "payment_options": (S.PAYMENT_OPTIONS_SQL, SURVEY),
    "accessibility_pillar": (S.ACCESSIBILITY_PILLAR_SQL, SURVEY),
    "availability_pillar": (S.AVAILABILITY_PILLAR_SQL, SURVEY),
    "affordability_pillar": (S.AFFORDABILITY_PILLAR_SQL, SURVEY),
    "resilience_pillar": (S.RESILIENCE_PILLAR_SQL, SURVEY),
    "infrastructure_pillar": (S.INFRASTRUCTURE_PILLAR_SQL, SURVEY),
    "national_median_prices": (S.NATIONAL_MEDIAN_PRICES_SQL, SURVEY),
    "market_median_prices": (S.MARKET_MEDIAN_PRICES_SQL, SURVEY),
    "market_item_price_scores": (S.MARKET_ITEM_PRICE_SCORES_SQL, SURVEY),
    "market_item_availability": (S.MARKET_ITEM_AVAILABILITY_SQL, SURVEY),
    "market_item_restock_scores": (S.MARKET_ITEM_RESTOCK_SCORES_SQL, SURVEY),
    "vendor_indicator_flags": (S.VENDOR_INDICATOR_FLAGS_SQL, SURVEY),
    "score_markets": (S.SCORE_MARKETS_SQL, SURVEY),
    "score_markets_attainable": (S.SCORE_MARKETS_ATTAINABLE_SQL, SURVEY),
    "score_markets_deduplicated": (S.SCORE_MARKETS_DEDUPLICATED_SQL, SURVEY),
    "market_indicator_table": (S.MARKET_INDICATOR_TABLE_SQL, SURVEY),
    "export_scores_csv": (S.EXPORT_SCORES_CSV_SQL, SURVEY),
    "market_sample_sizes": (D.MARKET_SAMPLE_SIZES_SQL, SURVEY),
    "latest_interview_versions": (D.LATEST_INTERVIEW_VERSIONS_SQL, SURVEY),
    "answer_code_audit": (D.ANSWER_CODE_AUDIT_SQL, SURVEY),
    "enumerator_answer_patterns": (D.ENUMERATOR_ANSWER_PATTERNS_SQL, SURVEY),
    "published_score_check": (D.PUBLISHED_SCORE_CHECK_SQL, ["published_scores"]),
    "unlocated_markets": (D.UNLOCATED_MARKETS_SQL, SURVEY + ["market_locations"]),
    "null_score_diagnosis": (D.NULL_SCORE_DIAGNOSIS_SQL, SURVEY),
    "country_round_summary": (R.COUNTRY_ROUND_SUMMARY_SQL, SURVEY),
    "score_change_between_rounds": (R.SCORE_CHANGE_BETWEEN_ROUNDS_SQL, SURVEY),
    "lowest_scoring_markets": (R.LOWEST_SCORING_MARKETS_SQL, SURVEY),
    "publish_scores_archive": (R.PUBLISH_SCORES_ARCHIVE_SQL, SURVEY + ["published_scores"]),
    "market_points": (M.MARKET_POINTS_SQL, ["market_locations"]),
    "clean_market_labels": (M.CLEAN_MARKET_LABELS_SQL, ["market_locations"]),
    "overall_score_map_layer": (M.OVERALL_SCORE_MAP_LAYER_SQL, ["published_scores", "market_locations"]),
    "layer_extent": (G.LAYER_EXTENT_SQL, ["boundary_vertices"]),
    "boundary_rings": (G.BOUNDARY_RINGS_SQL, ["boundary_vertices"]),
    "area_centroids": (G.AREA_CENTROIDS_SQL, ["boundary_vertices"]),
    "disputed_areas": (G.DISPUTED_AREAS_SQL, ["boundary_features", "boundary_vertices"]),
    "tidy_area_names": (G.TIDY_AREA_NAMES_SQL, ["boundary_features"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    sql, tables = CASES[name]
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    expected = duckdb_over(data_dir, tables).execute(sql).df()
    assert_same_rows(got, expected, list(got.columns))
