"""Pillars and the composite market functionality score.

``score_markets`` is one lazy plan: the survey is scanned once per column family
(Parquet reads only the columns each family needs), reduced to market-level rows
map-side, merged with one shuffle of those rows, and weighted in a projection.
Nothing is collected to the driver; the item counts that scale the pillars come
from the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from pyspark.sql import functions as F

from marketscore.functions.expressions import col, row_total, row_total_sql, weighted_sql
from marketscore.operators.columns import SurveyLayout, quote, survey_layout
from marketscore.operators.aggregates import merge_on_keys
from marketscore.operators.indicators import (
    SHARE_INDICATORS,
    SOCIAL_MAX,
    count_indicators,
    market_indicator_table,
)
from marketscore.operators.items import item_indicators
from marketscore.sources.survey import rename_keys
from marketscore.spec import (
    COUNTY_KEYS,
    DEFAULT_SPEC,
    PILLAR_COLUMNS,
    SINGLE_SUPPLIER_BANDS,
    Bands,
    ScoreSpec,
)


def _top(bands: Bands) -> float:
    return float(max(list(bands.points) + [bands.otherwise]))


def _max(indicator: str) -> float:
    return _top(SHARE_INDICATORS[indicator].bands)


def pillar_maxima(layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> dict[str, float]:
    """Denominator of each pillar.

    The standard denominators follow the published method: availability is scaled
    by three points per *price* item and resilience by three per stocked item,
    which lets resilience exceed its weight. ``attainable`` uses the highest
    reachable totals instead.
    """
    n, s = layout.n_price_items, layout.n_stock_items
    if n == 0 or s == 0:
        raise ValueError("the survey has no price or no stocked items to scale pillars by")
    accessibility = _max("physical_access") + _max("road_access") + SOCIAL_MAX + _max("safety_access")
    affordability = spec.price_scale + _max("financial_access") + _max("price_volatility")
    infrastructure = _max("market_facilities") + _max("storage_access") + _max("payment_options")
    if spec.denominators == "attainable":
        availability = 3.0 * layout.n_availability_items
        resilience = 3.0 * s + _top(SINGLE_SUPPLIER_BANDS) * len(layout.singles) + _max("supply_chain")
    else:
        availability = 3.0 * n
        resilience = 3.0 * s
    return {
        "accessibility": accessibility,
        "availability": availability,
        "affordability": affordability,
        "resilience": resilience,
        "infrastructure": infrastructure,
    }


#: The indicators that make up each pillar.
PILLAR_INDICATORS: dict[str, tuple[str, ...]] = {
    "accessibility": (
        "physical_access_score", "physical_roads_access_score", "social_access_score", "safety_access_score"),
    "availability": ("availability_score",),
    "affordability": ("afford_price_score", "afford_finance_score", "afford_price_vol_score"),
    "resilience": ("resil_restock_score", "resil_supply_diverse_score", "resil_supply_score"),
    "infrastructure": ("infra_facilities_score", "infra_storage_score", "infra_payment_score"),
}


def pillar_columns(layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC, renamed: dict[str, str] | None = None) -> dict[str, Column]:
    """Weighted pillars from indicator scores; any NULL indicator makes its pillar NULL.

    ``renamed`` names other columns to read some indicators from.
    """
    maxima, renamed = pillar_maxima(layout, spec), renamed or {}
    return {
        f"mfs_{name}_pillar_score": F.expr(weighted_sql(
            row_total_sql([quote(renamed.get(c, c)) for c in indicators], skip_nulls=False), maxima[name], spec.weights[name]))
        for name, indicators in PILLAR_INDICATORS.items()
    }


def indicator_factors(layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> dict[str, float]:
    """How many points of the total score one point of each indicator is worth."""
    maxima = pillar_maxima(layout, spec)
    return {c: spec.weights[name] / maxima[name] for name, indicators in PILLAR_INDICATORS.items() for c in indicators}


def score_table(indicators: DataFrame, layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys, the five pillars and their strict sum, from an indicator table."""
    pillars = pillar_columns(layout, spec)
    return indicators.select(
        *[col(k) for k in spec.keys], *[expr.alias(name) for name, expr in pillars.items()]
    ).withColumn("mfs_score", row_total(list(PILLAR_COLUMNS), skip_nulls=False))


def score_markets(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Five weighted pillars and the unrounded 0-100 score for every market."""
    layout = survey_layout(survey.columns, spec)
    return score_table(market_indicator_table(survey, spec), layout, spec)


def score_form(survey: DataFrame, spec: ScoreSpec, names: dict[str, str]) -> DataFrame:
    """Scores of a survey whose form differs from the standard one.

    ``names`` maps the form's area columns to the keys of ``spec``, which also sets its column patterns,
    answer codes and scales. Items are found in the form's own columns; a
    column family that matches none raises ``MissingFamilyError``.
    """
    return score_markets(rename_keys(survey, names), spec)


def _one_pillar(survey: DataFrame, name: str, spec: ScoreSpec, counts=(), items=()) -> DataFrame:
    """One pillar, computing only the indicators it is built from."""
    layout = survey_layout(survey.columns, spec)
    frames = []
    if counts:
        frames.append(count_indicators(survey, counts, spec, layout))
    if items:
        frames.append(item_indicators(survey, spec, layout, availability="availability" in items,
                                      prices="price" in items, restock="restock" in items))
    merged = frames[0] if len(frames) == 1 else merge_on_keys(frames, list(spec.keys))
    return merged.select(*[col(k) for k in spec.keys], pillar_columns(layout, spec)[name].alias(name))


def accessibility_pillar(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """(physical + roads + social + safety points) / 17 * 25."""
    return _one_pillar(survey, "mfs_accessibility_pillar_score", spec,
                       counts=("physical_access", "road_access", "social_access", "safety_access"))


def availability_pillar(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Availability points / (3N) * 30, N being the number of price items."""
    return _one_pillar(survey, "mfs_availability_pillar_score", spec, items=("availability",))


def affordability_pillar(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """(price level + financial access + volatility points) / 27 * 15."""
    return _one_pillar(survey, "mfs_affordability_pillar_score", spec,
                       counts=("financial_access", "price_volatility"), items=("price",))


def resilience_pillar(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """(restock + supplier diversity + supply chain points) / (3S) * 20; may exceed 20."""
    return _one_pillar(survey, "mfs_resilience_pillar_score", spec,
                       counts=("supplier_diversity", "supply_chain"), items=("restock",))


def infrastructure_pillar(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """(facilities + storage + payment points) / 10 * 10."""
    return _one_pillar(survey, "mfs_infrastructure_pillar_score", spec,
                       counts=("market_facilities", "storage_access", "payment_options"))


def score_markets_attainable(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Scores with pillar denominators at the attainable maxima (no pillar above its weight)."""
    return score_markets(survey, spec.attainable())


def score_counties(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Scores with the county as the unit of analysis; price baselines stay national."""
    return score_markets(survey, spec.with_keys(COUNTY_KEYS))


def score_vendor_types(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Scores per market and vendor type, to compare what wholesalers and retailers report.

    Every indicator and pillar is computed as for markets with the vendor type
    added to the unit; price baselines stay national, so a vendor type's prices
    are judged against the same medians as the market's.
    """
    return score_markets(survey, spec.with_keys(tuple(spec.keys) + ("vendor_type",)))
