"""Cost of a basket of goods in every market, with gaps filled from the surrounding area."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import col
from marketscore.operators.columns import quote, survey_layout
from marketscore.operators.medians import medians, name_groups
from marketscore.spec import DEFAULT_SPEC, ScoreSpec


def market_basket_cost(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC) -> DataFrame:
    """What one unit of every priced item costs in each market.

    An item's price is the median of the market's own prices. Without any, it is the median
    of all prices in the county, else in the state, else in the country, always of the same
    round. ``n_market``, ``n_county``, ``n_state`` and ``n_country`` tell how many items were priced at each
    level. The cost is NULL when an item has no price in the whole country. Only prices above 0 count.
    """
    prices = survey_layout(survey.columns, spec).prices
    names = [item for item, _ in prices]
    levels = {
        "market": list(spec.keys), "county": ["country", "survey_round", "state", "county"],
        "state": ["country", "survey_round", "state"], "country": ["country", "survey_round"],
    }
    columns = [f"price_{i}" for i in range(len(prices))]
    positive = survey.select(*[col(k) for k in spec.keys], *[
        F.expr(f"CASE WHEN {quote(c)} > 0 AND NOT isnan({quote(c)}) THEN double({quote(c)}) END").alias(name)
        for name, (_, c) in zip(columns, prices)
    ])

    def priced(level: str) -> DataFrame:
        return name_groups(medians(positive, levels[level], columns), positive, levels[level], names, F.col("median").alias(f"median_{level}"))

    def fill(table: DataFrame, level: str) -> DataFrame:
        keys = [*levels[level], "item"]
        area = priced(level).withColumnsRenamed({k: f"area_{k}" for k in keys})
        same = [col(k).eqNullSafe(col(f"area_{k}")) for k in keys]
        return table.join(area, same, "left").drop(*[f"area_{k}" for k in keys])

    table = reduce(fill, ["county", "state", "country"], priced("market"))
    found = [F.col(f"median_{level}") for level in levels]
    used = F.coalesce(*found)
    first = {level: reduce(lambda a, b: a & b, [x.isNull() for x in found[:i]], found[i].isNotNull())
             for i, level in enumerate(levels)}
    return table.groupBy(*[col(k) for k in spec.keys]).agg(
        F.when(F.count(used) == len(prices), F.sum(used)).alias("basket_cost"),
        *[F.count_if(test).cast("int").alias(f"n_{level}") for level, test in first.items()],
    )
