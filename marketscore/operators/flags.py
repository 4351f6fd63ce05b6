"""Per-interview 0/1 flags counted by the share-based indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from marketscore.functions.expressions import answer_flag, any_selected, col
from marketscore.operators.columns import SurveyLayout, survey_layout
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

# Flag name -> the indicator that counts it.
FLAG_NAMES: tuple[str, ...] = (
    "physical_barrier",
    "road_hazard",
    "social_yes",
    "safety_issue",
    "financial_barrier",
    "price_volatile",
    "supply_difficulty",
    "building_hazard",
    "no_market_storage",
    "non_cash_payment",
)


def flag_columns(layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Flag expressions, each NULL when an answer it reads is NULL."""
    return {
        "physical_barrier": any_selected(layout.physical),
        "road_hazard": col(spec.road_column).cast("int"),
        "social_yes": answer_flag(spec.social_column, spec.yes_code),
        "safety_issue": any_selected(layout.safety),
        "financial_barrier": any_selected(layout.financial),
        "price_volatile": answer_flag(spec.volatility_column, spec.yes_code),
        "supply_difficulty": any_selected(layout.supply_chain),
        "building_hazard": col(spec.building_column).cast("int"),
        "no_market_storage": answer_flag(spec.storage_column, spec.no_storage_codes),
        "non_cash_payment": any_selected(layout.payment),
    }


def flag_inputs(layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> dict[str, tuple[str, ...]]:
    """The survey columns each flag reads."""
    return {
        "physical_barrier": layout.physical,
        "road_hazard": (spec.road_column,),
        "social_yes": (spec.social_column,),
        "safety_issue": layout.safety,
        "financial_barrier": layout.financial,
        "price_volatile": (spec.volatility_column,),
        "supply_difficulty": layout.supply_chain,
        "building_hazard": (spec.building_column,),
        "no_market_storage": (spec.storage_column,),
        "non_cash_payment": layout.payment,
    }


def vendor_flags(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, keep=("submission_id",)) -> DataFrame:
    """One row per interview row with the market key and every flag."""
    layout = survey_layout(survey.columns, spec)
    flags = flag_columns(layout, spec)
    return survey.select(
        *[col(c) for c in keep],
        *[col(k) for k in spec.keys],
        *[expr.alias(name) for name, expr in flags.items()],
    )
