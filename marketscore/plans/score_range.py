"""Bounds of the market score over everything that missing answers may have been."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import band_score, col, num, row_total
from marketscore.operators.aggregates import flag_counts, merge_on_keys, share_of_all
from marketscore.operators.columns import SurveyLayout, survey_layout
from marketscore.operators.diagnostics import STRICT_INDICATORS
from marketscore.operators.flags import flag_columns, flag_inputs
from marketscore.operators.indicators import SHARE_INDICATORS, SOCIAL_MAX, market_indicator_table
from marketscore.plans.scoring import pillar_columns
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

BANDS = {indicator.flag: indicator.bands for indicator in SHARE_INDICATORS.values()}


def indicator_bounds(survey: DataFrame, layout: SurveyLayout, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Per market, ``<score>__low`` and ``<score>__high`` of the indicators that one missing answer voids.

    A vendor whose flag is missing counts as flagged in one case and as not flagged in the other,
    unless an option that was answered flags it anyway. Points only fall as more vendors are
    flagged, so the two cases hold the extremes.
    """
    columns, inputs = flag_columns(layout, spec), flag_inputs(layout, spec)
    flags: dict[str, Column] = {}
    for flag in STRICT_INDICATORS.values():
        flagged_anyway = F.lit(0)
        if len(inputs[flag]) > 1:  # the options of one question
            flagged_anyway = F.greatest(*[F.when(col(c) == 1, 1).otherwise(0) for c in inputs[flag]])
        flags[f"{flag}__high"] = F.coalesce(columns[flag], flagged_anyway)
        flags[f"{flag}__low"] = F.coalesce(columns[flag], F.lit(1))
    keys = [col(k) for k in spec.keys]
    shares, points = [], []
    for score, flag in STRICT_INDICATORS.items():
        for bound in ("low", "high"):
            name = f"{flag}__{bound}"
            if flag in BANDS:
                shares.append(share_of_all(name).alias(name))
                points.append(band_score(name, BANDS[flag]).alias(f"{score}__{bound}"))
            else:  # any flagged vendor takes all points
                shares.append(F.expr(f"CASE WHEN {name}__k > 0 THEN 0D ELSE {num(SOCIAL_MAX)} END").alias(name))
                points.append(F.col(name).alias(f"{score}__{bound}"))
    return flag_counts(survey, spec.keys, flags).select(*keys, *shares).select(*keys, *points)


def possible_score_range(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Each market's score with the lowest and the highest that its missing answers leave possible.

    A market without missing answers has its score as both bounds.
    """
    layout = survey_layout(survey.columns, spec)
    keys = [col(k) for k in spec.keys]
    merged = merge_on_keys(
        [market_indicator_table(survey, spec), indicator_bounds(survey, layout, spec)], list(spec.keys))
    totals = {"mfs_score": {}} | {
        f"score_{bound}": {score: f"{score}__{bound}" for score in STRICT_INDICATORS} for bound in ("low", "high")
    }
    pillars = {total: pillar_columns(layout, spec, renamed) for total, renamed in totals.items()}
    return merged.select(
        *keys, *[column.alias(f"{total}__{name}") for total, found in pillars.items() for name, column in found.items()]
    ).select(
        *keys, *[row_total([f"{total}__{name}" for name in found], skip_nulls=False).alias(total) for total, found in pillars.items()]
    )
