"""Item-level operators: availability modes, price medians and restock medians.

Restock points have four possible values, so their medians come from four counters in one
grouped aggregate over the wide survey rows. Availability modes and price medians are read
from counts (``operators.medians``) that merge before the shuffle, so a market
with a third of all rows reaches no task as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import (
    category_score,
    col,
    price_level_score,
    rescale_sql,
    restock_margin_score,
    restock_margin_sql,
    row_total_sql,
)
from marketscore.operators.aggregates import merge_on_keys, unpivot_items
from marketscore.operators.columns import SurveyLayout, quote, survey_layout
from marketscore.operators.medians import medians, modes, name_groups
from marketscore.spec import AVAILABILITY_POINTS, DEFAULT_SPEC, ScoreSpec


def _layout(survey: DataFrame, spec: ScoreSpec, layout: SurveyLayout | None) -> SurveyLayout:
    return layout if layout is not None else survey_layout(survey.columns, spec)


def _median_of_points(points: str) -> str:
    """SQL for the median of restock points (0 to 3), from how many rows have each value or less."""
    total = f"count({points})"

    def at(rank: str) -> str:
        steps = " ".join(f"WHEN {rank} <= count_if({points} <= {value}) THEN {value}.0D" for value in range(3))
        return f"CASE {steps} ELSE 3.0D END"

    return f"CASE WHEN {total} > 0 THEN ({at(f'({total} + 1) div 2')} + {at(f'({total} div 2 + 1)')}) / 2 END"


def market_restock_medians(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """One row per market: ``median_points__<i>`` and ``n_scored__<i>`` of each stocked item, by its place."""
    layout = _layout(survey, spec, layout)
    aggs: list[Column] = []
    for i, (_, stock, duration) in enumerate(layout.stocks):
        points = restock_margin_sql(stock, duration)
        aggs += [F.expr(_median_of_points(points)).alias(f"median_points__{i}"), F.expr(f"count({points})").alias(f"n_scored__{i}")]
    return survey.groupBy(*[col(k) for k in spec.keys]).agg(*aggs)


def _price_items(layout: SurveyLayout) -> tuple[list[str], list[str]]:
    return [item for item, _ in layout.prices], [c for _, c in layout.prices]


def market_price_medians(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Exact median price and price count per market and item."""
    names, columns = _price_items(_layout(survey, spec, layout))
    found = medians(survey, spec.keys, columns)
    return name_groups(found, survey, spec.keys, names, F.col("median").alias("market_median"), F.col("total").alias("n_prices"))


def national_price_medians(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Exact median of all vendors' prices per country, round and item (not a median of medians)."""
    names, columns = _price_items(_layout(survey, spec, layout))
    keys = spec.national_keys
    found = medians(survey, keys, columns)
    return name_groups(found, survey, keys, names, F.col("median").alias("national_median"), F.col("total").alias("n_prices"))


def attach_national(market: DataFrame, national: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Each market item's national baseline beside its market median.

    The national table has one row per country, round and item, so its size is
    set by the calendar and the item list, not by the number of vendors, and it is
    broadcast.
    """
    m, n = market.alias("m"), F.broadcast(national).alias("n")
    cond = [F.col(f"m.{quote(k)}").eqNullSafe(F.col(f"n.{quote(k)}")) for k in list(spec.national_keys) + ["item"]]
    return m.join(n, cond, "left").select(
        *[F.col(f"m.{quote(k)}").alias(k) for k in spec.keys], F.col("m.item").alias("item"),
        F.col("m.market_median").alias("market_median"), F.col("n.national_median").alias("national_median"),
    )


def market_item_price_points(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Per market and item: market median, national median and price level points."""
    joined = attach_national(market_price_medians(survey, spec, layout),
                             national_price_medians(survey, spec, layout), spec)
    return joined.withColumn("price_points", price_level_score("market_median", "national_median"))


def price_level_scores(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """afford_price_sum (non-NULL points, 0 if none) and its 0-12 rescaling per market."""
    layout = _layout(survey, spec, layout)
    n = layout.n_price_items
    summed = market_item_price_points(survey, spec, layout).groupBy(*[col(k) for k in spec.keys]).agg(
        F.coalesce(F.sum("price_points"), F.lit(0.0)).alias("afford_price_sum"))
    return summed.withColumn(
        "afford_price_score", F.expr(rescale_sql("afford_price_sum", -2 * n, 2 * n, spec.price_scale)))


def restock_scores(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """resil_restock_score per market: the sum of its items' median points."""
    layout = _layout(survey, spec, layout)
    points = [f"median_points__{i}" for i in range(layout.n_stock_items)]
    return market_restock_medians(survey, spec, layout).select(
        *[col(k) for k in spec.keys], F.expr(row_total_sql(points, skip_nulls=True)).alias("resil_restock_score"))


def availability_scores(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """availability_score per market: the sum of points of its items' modal answers."""
    return market_item_availability(survey, spec, layout).groupBy(*[col(k) for k in spec.keys]).agg(
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("availability_score"))


def item_indicators(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None,
                    availability=True, prices=True, restock=True) -> DataFrame:
    """availability_score, afford_price_sum/score and resil_restock_score per market."""
    layout = _layout(survey, spec, layout)
    parts = [(availability, availability_scores), (restock, restock_scores), (prices, price_level_scores)]
    frames = [score(survey, spec, layout) for wanted, score in parts if wanted]
    return frames[0] if len(frames) == 1 else merge_on_keys(frames, list(spec.keys))


def market_item_availability(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Modal availability answer per market and item, its answer count and its points."""
    layout = _layout(survey, spec, layout)
    found = modes(survey, spec.keys, [c for _, c in layout.availability])
    names = [item for item, _ in layout.availability]
    long = name_groups(found, survey, spec.keys, names, F.col("answer").alias("modal_answer"), F.col("n").alias("n_answers"))
    return long.withColumn("points", category_score("modal_answer", AVAILABILITY_POINTS))


def market_median_prices(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Exact median unit price per market and item, and the number of prices behind it."""
    return market_price_medians(survey, spec, layout)


def national_median_prices(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Exact median unit price per country, round and item over all vendor rows."""
    return national_price_medians(survey, spec, layout)


def market_item_price_scores(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Per market and item: market median, national median and price level points."""
    return market_item_price_points(survey, spec, layout)


def market_item_restock_scores(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, layout=None) -> DataFrame:
    """Median of the vendors' stock-versus-restock points per market and stocked item."""
    layout = _layout(survey, spec, layout)
    stats = market_restock_medians(survey, spec, layout)
    items = {item: {"median_points": F.col(f"median_points__{i}"), "n_scored": F.col(f"n_scored__{i}")}
             for i, (item, _, _) in enumerate(layout.stocks)}
    return unpivot_items(stats, spec.keys, items)


def interview_item_measures(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """Each interview as one row per item: availability, price, stock, restock time and points."""
    layout = survey_layout(survey.columns, spec)
    items: dict[str, dict] = {}
    for item, c in layout.availability:
        items.setdefault(item, {})["available"] = col(c).cast("string")
    for item, c in layout.prices:
        items.setdefault(item, {})["price"] = col(c).cast("double")
    for item, stock, duration in layout.stocks:
        items.setdefault(item, {}).update({
            "stock": col(stock).cast("double"),
            "restock_duration": col(duration).cast("double"),
            "restock_points": restock_margin_score(stock, duration),
        })
    ordered = {item: items[item] for item in layout.items()}
    for measures in ordered.values():
        measures.setdefault("available", F.lit(None).cast("string"))
        for m in ("price", "stock", "restock_duration", "restock_points"):
            measures.setdefault(m, F.lit(None).cast("double"))
    long = unpivot_items(survey, ["submission_id"] + list(spec.keys), ordered)
    return long.select(
        "submission_id", *[col(k) for k in spec.keys], "item",
        "available", "price", "stock", "restock_duration", "restock_points",
    )
