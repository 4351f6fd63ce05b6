"""The fourteen market indicators.

Every indicator has the signature ``name(survey, spec) -> DataFrame`` and returns
one row per market of ``spec.keys`` with its value and score columns. The
share-based ones are all read from one set of per-market counts, so computing any
number of them costs one grouped aggregate over the survey.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import answer_flag, band_score, band_sql, col, num, row_total_sql
from marketscore.operators.aggregates import (
    any_vendor,
    flag_counts,
    merge_on_keys,
    share_of_all,
    share_of_answered,
    share_strict,
)
from marketscore.operators.columns import SurveyLayout, survey_layout
from marketscore.operators.flags import flag_columns
from marketscore.operators.items import item_indicators
from marketscore.spec import (
    DEFAULT_SPEC,
    FACILITY_BANDS,
    FINANCE_BANDS,
    PAYMENT_BANDS,
    PHYSICAL_BANDS,
    ROAD_BANDS,
    SAFETY_BANDS,
    SINGLE_SUPPLIER_BANDS,
    STORAGE_BANDS,
    SUPPLY_CHAIN_BANDS,
    VOLATILITY_BANDS,
    Bands,
    ScoreSpec,
)


@dataclass(frozen=True)
class ShareIndicator:
    """An indicator that bands the share of a market's vendors raising one flag."""

    flag: str
    value: str
    score: str
    bands: Bands
    policy: str  # 'strict': any NULL flag voids the market; 'of_all': NULL counts as no


SHARE_INDICATORS: dict[str, ShareIndicator] = {
    "physical_access": ShareIndicator("physical_barrier", "physical_access", "physical_access_score", PHYSICAL_BANDS, "strict"),
    "road_access": ShareIndicator("road_hazard", "physical_roads_access", "physical_roads_access_score", ROAD_BANDS, "strict"),
    "safety_access": ShareIndicator("safety_issue", "safety_access", "safety_access_score", SAFETY_BANDS, "strict"),
    "financial_access": ShareIndicator("financial_barrier", "afford_finance", "afford_finance_score", FINANCE_BANDS, "strict"),
    "price_volatility": ShareIndicator("price_volatile", "afford_price_vol", "afford_price_vol_score", VOLATILITY_BANDS, "strict"),
    "supply_chain": ShareIndicator("supply_difficulty", "resil_supply", "resil_supply_score", SUPPLY_CHAIN_BANDS, "strict"),
    "market_facilities": ShareIndicator("building_hazard", "infra_facilities", "infra_facilities_score", FACILITY_BANDS, "strict"),
    "storage_access": ShareIndicator("no_market_storage", "infra_storage", "infra_storage_score", STORAGE_BANDS, "strict"),
    "payment_options": ShareIndicator("non_cash_payment", "infra_payment", "infra_payment_score", PAYMENT_BANDS, "of_all"),
}

# The count-based indicators in the order the indicator table lists them.
COUNT_INDICATORS: tuple[str, ...] = (
    "physical_access", "road_access", "social_access", "safety_access",
    "financial_access", "price_volatility", "supplier_diversity", "supply_chain",
    "market_facilities", "storage_access", "payment_options",
)
SOCIAL_MAX = 2.0


def _layout(survey: DataFrame, spec: ScoreSpec, layout: SurveyLayout | None) -> SurveyLayout:
    return layout if layout is not None else survey_layout(survey.columns, spec)


def _single_flag(column: str) -> str:
    return f"single__{column}"


def market_counts(survey: DataFrame, names, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """One grouped aggregate holding the counts behind the named count-based indicators."""
    layout = _layout(survey, spec, layout)
    all_flags = flag_columns(layout, spec)
    flags: dict[str, Column] = {}
    for name in names:
        if name in SHARE_INDICATORS:
            f = SHARE_INDICATORS[name].flag
            flags[f] = all_flags[f]
        elif name == "social_access":
            flags["social_yes"] = all_flags["social_yes"]
        elif name == "supplier_diversity":
            for c in layout.singles:
                flags[_single_flag(c)] = answer_flag(c, spec.yes_code)
        else:
            raise KeyError(name)
    return flag_counts(survey, spec.keys, flags)


def count_indicator_columns(names, spec: ScoreSpec = DEFAULT_SPEC, layout: SurveyLayout | None = None):
    """Two projections over ``market_counts``: the shares, then the points banded from them.

    Banding reads the share by name from the first projection, so each share is
    computed once per market instead of once per band edge.
    """
    values: list[Column] = []
    scores: list[Column] = []
    for name in names:
        if name in SHARE_INDICATORS:
            ind = SHARE_INDICATORS[name]
            share = share_strict(ind.flag) if ind.policy == "strict" else share_of_all(ind.flag)
            values.append(share.alias(ind.value))
            scores += [F.col(ind.value), band_score(ind.value, ind.bands).alias(ind.score)]
        elif name == "social_access":
            values.append(any_vendor("social_yes").alias("social__any"))
            scores.append(F.expr(f"CASE WHEN social__any THEN 0.0D WHEN NOT social__any THEN {num(SOCIAL_MAX)} END")
                          .alias("social_access_score"))
        elif name == "supplier_diversity":
            banded = []
            for c in layout.singles:
                values.append(share_of_answered(_single_flag(c)).alias(_single_flag(c)))
                banded.append(band_sql(_single_flag(c), SINGLE_SUPPLIER_BANDS))
            scores += [F.expr(b).alias(c) for b, c in zip(banded, layout.singles)]
            scores.append(F.expr(row_total_sql(banded, skip_nulls=True)).alias("resil_supply_diverse_score"))
    return values, scores


def count_indicators(survey: DataFrame, names, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """The named count-based indicators from one grouped aggregate."""
    layout = _layout(survey, spec, layout)
    counts = market_counts(survey, names, spec, layout)
    values, scores = count_indicator_columns(names, spec, layout)
    keys = [col(k) for k in spec.keys]
    return counts.select(*keys, *values).select(*keys, *scores)


def physical_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting a physical barrier other than roads or buildings (0-8)."""
    return count_indicators(survey, ["physical_access"], spec)


def road_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting hazardous roads to the market (0-4)."""
    return count_indicators(survey, ["road_access"], spec)


def social_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """0 if any vendor reports social barriers, 2 if none; NULL on any missing answer."""
    return count_indicators(survey, ["social_access"], spec)


def safety_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting a safety issue (0-3)."""
    return count_indicators(survey, ["safety_access"], spec)


def financial_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting a financial barrier (0-9)."""
    return count_indicators(survey, ["financial_access"], spec)


def price_volatility(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting volatile prices (0-6)."""
    return count_indicators(survey, ["price_volatility"], spec)


def supplier_diversity(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Points per supplier category for reliance on one supplier, and their sum."""
    return count_indicators(survey, ["supplier_diversity"], spec)


def supply_chain(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting supply chain difficulties (0-12)."""
    return count_indicators(survey, ["supply_chain"], spec)


def market_facilities(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors reporting hazardous buildings in the marketplace (0-4)."""
    return count_indicators(survey, ["market_facilities"], spec)


def storage_access(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors without storage in the marketplace (0-3)."""
    return count_indicators(survey, ["storage_access"], spec)


def payment_options(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of vendors accepting a non-cash payment (0-3, higher is better)."""
    return count_indicators(survey, ["payment_options"], spec)


def item_availability(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Sum over items of the points of each item's modal availability answer."""
    return item_indicators(survey, spec, layout, prices=False, restock=False)


def price_level(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Market median prices against national medians, summed and rescaled to 0-12."""
    return item_indicators(survey, spec, layout, availability=False, restock=False)


def restock_resilience(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Sum over stocked items of the market median of vendors' restock points."""
    return item_indicators(survey, spec, layout, availability=False, prices=False)


# Column order of the wide indicator table.
INDICATOR_TABLE_COLUMNS: tuple[str, ...] = (
    "physical_access", "physical_access_score",
    "physical_roads_access", "physical_roads_access_score",
    "social_access_score",
    "safety_access", "safety_access_score",
    "availability_score",
    "afford_price_sum", "afford_price_score",
    "afford_finance", "afford_finance_score",
    "afford_price_vol", "afford_price_vol_score",
    "resil_restock_score",
)
INDICATOR_TABLE_TAIL: tuple[str, ...] = (
    "resil_supply_diverse_score",
    "resil_supply", "resil_supply_score",
    "infra_facilities", "infra_facilities_score",
    "infra_storage", "infra_storage_score",
    "infra_payment", "infra_payment_score",
)


def market_indicator_table(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Every indicator value and score of every market in one wide row.

    Three grouped aggregates, each reading only its own columns: the answer
    counts per market, the item statistics per market and the national price
    baselines. Both market-level results are already partitioned by the market
    key, so merging them adds no shuffle.
    """
    layout = survey_layout(survey.columns, spec)
    merged = merge_on_keys(
        [count_indicators(survey, COUNT_INDICATORS, spec, layout), item_indicators(survey, spec, layout)],
        list(spec.keys),
    )
    columns = list(INDICATOR_TABLE_COLUMNS) + list(layout.singles) + list(INDICATOR_TABLE_TAIL)
    return merged.select(*[col(k) for k in spec.keys], *[col(c).cast("double").alias(c) for c in columns])
