"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the Parquet tables (``vendor_interviews.parquet``,
``market_locations.parquet``, ...). Most jobs are lazy: nothing runs until the
caller writes or collects the result. Some do work when called, because their
purpose is to keep state: the stream and incremental jobs run their batches to
the end, and ``score_markets_deduplicated`` and ``nearest_working_market`` stage the table that
they read several times first. They write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketscore.operators import approx, cleaning, diagnostics, items, overlaps, price_checks, similarity, versions
from marketscore.operators import indicators as ind
from marketscore.functions.expressions import col
from marketscore.operators.columns import survey_layout
from marketscore.operators.flags import vendor_flags
from marketscore.plans import basket, geometry, map_layers, nearest, placement, reports, score_range, scoring
from marketscore.session import read_table, stage_table, table_path
from marketscore.sources import exports, ingest
from marketscore.sources.survey import read_survey, read_survey_columns
from marketscore.spec import DEFAULT_SPEC, MARKET_KEYS, ScoreSpec
from marketscore.streaming import incremental, progress


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_survey(spark, data_dir)


# Indicators -------------------------------------------------------------------

def physical_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.physical_access(_survey(spark, data_dir))


def road_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.road_access(_survey(spark, data_dir))


def social_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.social_access(_survey(spark, data_dir))


def safety_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.safety_access(_survey(spark, data_dir))


def financial_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.financial_access(_survey(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.price_volatility(_survey(spark, data_dir))


def item_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.item_availability(_survey(spark, data_dir))


def price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.price_level(_survey(spark, data_dir))


def restock_resilience(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.restock_resilience(_survey(spark, data_dir))


def supplier_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.supplier_diversity(_survey(spark, data_dir))


def supply_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.supply_chain(_survey(spark, data_dir))


def market_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.market_facilities(_survey(spark, data_dir))


def storage_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.storage_access(_survey(spark, data_dir))


def payment_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.payment_options(_survey(spark, data_dir))


def market_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ind.market_indicator_table(_survey(spark, data_dir))


# Pillars and scores -----------------------------------------------------------

def accessibility_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.accessibility_pillar(_survey(spark, data_dir))


def availability_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.availability_pillar(_survey(spark, data_dir))


def affordability_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.affordability_pillar(_survey(spark, data_dir))


def resilience_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.resilience_pillar(_survey(spark, data_dir))


def infrastructure_pillar(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.infrastructure_pillar(_survey(spark, data_dir))


def score_markets(spark: SparkSession, data_dir: str, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Scores by a form's own settings: its column patterns, answer codes, weights and key columns."""
    return scoring.score_markets(_survey(spark, data_dir), spec)


def score_markets_attainable(spark: SparkSession, data_dir: str, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    return scoring.score_markets_attainable(_survey(spark, data_dir), spec)


def score_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_counties(_survey(spark, data_dir))


def vendor_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_vendor_types(_survey(spark, data_dir))


# Item-level tables ------------------------------------------------------------

def national_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.national_median_prices(_survey(spark, data_dir))


def market_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.market_median_prices(_survey(spark, data_dir))


def market_item_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.market_item_price_scores(_survey(spark, data_dir))


def market_item_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.market_item_availability(_survey(spark, data_dir))


def market_item_restock_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.market_item_restock_scores(_survey(spark, data_dir))


def interview_item_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.interview_item_measures(_survey(spark, data_dir))


def vendor_indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_flags(_survey(spark, data_dir))


# Interview versions and data quality --------------------------------------------

def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def latest_interview_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_interview_versions(_survey(spark, data_dir))


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.repeated_submissions(_survey(spark, data_dir))


def score_markets_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores over the latest upload of each interview.

    The deduplicated rows are staged once as a table: every scoring branch then
    reads its columns from it instead of repeating the shuffle by interview id.
    """
    survey = _survey(spark, data_dir)
    layout = survey_layout(survey.columns)
    needed = ["interview_uuid", "submission_id", "submission_time", *MARKET_KEYS, *layout.scoring_columns()]
    narrow = survey.select(*[col(c) for c in dict.fromkeys(needed)])
    current = stage_table(spark, versions.current_versions(narrow), "current_interviews")
    return scoring.score_markets(current)


def market_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.market_sample_sizes(_survey(spark, data_dir))


def answer_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.answer_code_audit(_survey(spark, data_dir))


def enumerator_answer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.enumerator_answer_patterns(_survey(spark, data_dir))


def similar_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.similar_interviews(_survey(spark, data_dir))


def overlapping_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlaps.overlapping_interviews(_survey(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_checks.price_outliers(_survey(spark, data_dir))


def clean_interviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned interviews and their change log, and return the log.

    They go to ``out_dir``, by default a new folder under the checkpoint folder.
    """
    root = out_dir or incremental.new_state_root(spark, "clean_interviews")
    cleaning.write_cleaned(spark, _survey(spark, data_dir), _table(spark, data_dir, "market_locations"), root)
    return cleaning.read_cleaned(spark, root)[1]


def null_score_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.null_score_diagnosis(_survey(spark, data_dir))


def published_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.published_score_check(_table(spark, data_dir, "published_scores"))


def unlocated_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.unlocated_markets(_survey(spark, data_dir), _table(spark, data_dir, "market_locations"))


def survey_column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.survey_column_families(spark, read_survey_columns(spark, data_dir))


# Reports ----------------------------------------------------------------------------

def country_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_round_summary(score_markets(spark, data_dir))


def score_change_between_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_change_between_rounds(score_markets(spark, data_dir))


def score_change_drivers(spark: SparkSession, data_dir: str, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    survey = _survey(spark, data_dir)
    factors = scoring.indicator_factors(survey_layout(survey.columns, spec), spec)
    return reports.score_change_drivers(ind.market_indicator_table(survey, spec), factors)


def possible_score_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_range.possible_score_range(_survey(spark, data_dir))


def nearest_working_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the archive with the new scores merged in, staged once because the search reads it four times."""
    scores = stage_table(spark, publish_scores_archive(spark, data_dir), "merged_scores")
    return nearest.nearest_working_market(scores, _table(spark, data_dir, "market_locations"))


def market_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_score_trend(publish_scores_archive(spark, data_dir))


def lowest_scoring_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lowest_scoring_markets(score_markets(spark, data_dir))


def market_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket.market_basket_cost(_survey(spark, data_dir))


def approx_national_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_national_median_prices(_survey(spark, data_dir))


def approx_market_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_market_median_prices(_survey(spark, data_dir))


# Publication ------------------------------------------------------------------------

def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows ``exports.write_scores_csv`` publishes, in their published order."""
    return exports.publication_table(score_markets(spark, data_dir))


def publish_scores_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.merge_into_archive(_table(spark, data_dir, "published_scores"), score_markets(spark, data_dir))


def ingest_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of an export: one row per submission and broken rule."""
    return ingest.quarantine(_survey(spark, data_dir))


# Maps ---------------------------------------------------------------------------------

def market_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers.market_points(_table(spark, data_dir, "market_locations"))


def market_point_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    return placement.market_point_placement(
        _table(spark, data_dir, "market_locations"), _table(spark, data_dir, "boundary_features"),
        _table(spark, data_dir, "boundary_vertices"))


def clean_market_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers.clean_market_labels(_table(spark, data_dir, "market_locations"))


def overall_score_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers.overall_score_map_layer(
        _table(spark, data_dir, "published_scores"), _table(spark, data_dir, "market_locations"))


def located_market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers.located_market_scores(
        _table(spark, data_dir, "published_scores"), _table(spark, data_dir, "market_locations"))


def pillar_map_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return map_layers.pillar_map_layers(
        _table(spark, data_dir, "published_scores"), _table(spark, data_dir, "market_locations"))


# Boundaries ---------------------------------------------------------------------------

# Map settings of the published country maps.
HOME_ISO3 = "KVR"
MAP_PAD = 0.5
DISPUTED_LABEL = "Disputed area"
SHORT_NAMES = {"United Provinces of Orrin": "UPO", "Free State of Quillan": "FSQ"}
COUNTY_MAP_BOX = geometry.Box(21.0, 3.0, 25.0, 7.0)


def tidy_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.tidy_area_names(_table(spark, data_dir, "boundary_features"), DISPUTED_LABEL, SHORT_NAMES)


def disputed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.disputed_areas(_table(spark, data_dir, "boundary_features"),
                                   _table(spark, data_dir, "boundary_vertices"))


def layer_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.layer_extent(_table(spark, data_dir, "boundary_vertices"), MAP_PAD)


def crop_to_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.crop_to_extent(_table(spark, data_dir, "boundary_vertices"), "county", COUNTY_MAP_BOX)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.area_centroids(_table(spark, data_dir, "boundary_vertices"))


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.boundary_rings(_table(spark, data_dir, "boundary_vertices"))


def neighbour_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return geometry.neighbour_country_labels(
        _table(spark, data_dir, "boundary_features"), _table(spark, data_dir, "boundary_vertices"),
        HOME_ISO3, MAP_PAD, DISPUTED_LABEL, SHORT_NAMES)


# Streams and incremental scoring --------------------------------------------------------

# Each takes the folder of its state. A call with the folder of an earlier one resumes
# there; without a folder, the job starts afresh under the checkpoint folder.

def stream_interview_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or incremental.new_state_root(spark, "stream_interview_counts")
    return progress.stream_interview_counts(spark, table_path(data_dir, "vendor_interviews"), root)


def stream_market_scores(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or incremental.new_state_root(spark, "stream_market_scores")
    return incremental.stream_market_scores(spark, table_path(data_dir, "vendor_interviews"), root)


def score_markets_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    root = state_dir or incremental.new_state_root(spark, "score_markets_incremental")
    batches = incremental.export_batches(spark, table_path(data_dir, "vendor_interviews"), root)
    return incremental.score_batches(spark, batches, root)
