"""Approximate medians for very large surveys.

``percentile_approx`` keeps a fixed-size quantile sketch per group and merges
sketches map-side, so memory per group does not grow with the number of distinct
prices. With accuracy ``a`` the rank error is at most ``n / a``; the default of
1,000 keeps the returned price within 0.1% of the rows around the true median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import col
from marketscore.operators.aggregates import unpivot_items
from marketscore.operators.columns import survey_layout
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

ACCURACY = 1000


def approx_median_prices(survey: DataFrame, keys, spec: ScoreSpec = DEFAULT_SPEC, accuracy: int = ACCURACY) -> DataFrame:
    """One row per group of ``keys`` and price item: an approximate median and the exact count."""
    layout = survey_layout(survey.columns, spec)
    aggs = []
    for i, (_, c) in enumerate(layout.prices):
        price = col(c).cast("double")
        aggs += [F.percentile_approx(price, 0.5, accuracy).alias(f"approx__{i}"), F.count(price).alias(f"n__{i}")]
    wide = survey.groupBy(*[col(k) for k in keys]).agg(*aggs)
    items = {item: {"approx_median": F.col(f"approx__{i}"), "n_prices": F.col(f"n__{i}")}
             for i, (item, _) in enumerate(layout.prices)}
    return unpivot_items(wide, keys, items)


def approx_national_median_prices(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    return approx_median_prices(survey, list(spec.national_keys), spec)


def approx_market_median_prices(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    return approx_median_prices(survey, list(spec.keys), spec)
