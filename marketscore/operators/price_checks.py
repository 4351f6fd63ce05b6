"""Prices that stand far from the others of their item, for follow-up with the enumerator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import col
from marketscore.operators.columns import quote, survey_layout
from marketscore.spec import DEFAULT_SPEC, ScoreSpec

#: Smallest deviation of a logarithm that can matter; anything less is rounding.
LEAST_DEVIATION = 1e-9


def price_outliers(survey: DataFrame, spec: ScoreSpec = DEFAULT_SPEC, deviations: float = 3.0) -> DataFrame:
    """One row per upload and item whose price lies over ``deviations`` standard deviations from its peers.

    Peers are all prices of the item in the same country and round, outliers included, each
    upload once. Logarithms are compared, so a price ten times too high and one ten times too
    low stand out alike, and the currency doesn't matter. Missing, infinite, zero and
    negative prices take no part. Mean and deviation merge before the shuffle; the table
    of them has a row per country, round and item, whatever the number of interviews.
    """
    prices = survey_layout(survey.columns, spec).prices
    national = list(spec.national_keys)
    kept = ["submission_id", *national, "enumerator_code"]
    uploads = survey.select(*[col(c) for c in kept], *[col(c).cast("double").alias(f"price_{i}") for i, (_, c) in enumerate(prices)])
    long = (
        uploads.dropDuplicates(["submission_id"])
        .unpivot(kept, [f"price_{i}" for i in range(len(prices))], "item", "price")
        .where("price > 0 AND price < double('infinity')")
        .withColumn("size", F.ln("price"))
    )
    peers = long.groupBy(*[col(k) for k in national], "item").agg(
        F.avg("size").alias("mean"), F.stddev_samp("size").alias("deviation")
    )
    same = [F.col(f"p.{quote(k)}").eqNullSafe(F.col(f"g.{quote(k)}")) for k in [*national, "item"]]
    away = F.col("size") - F.col("mean")
    name = F.element_at(F.array(*[F.lit(item) for item, _ in prices]), F.substring_index("p.item", "_", -1).cast("int") + 1)
    return (
        long.alias("p").join(peers.alias("g"), same)
        .where((F.abs(away) > deviations * F.col("deviation")) & (F.abs(away) >= LEAST_DEVIATION) & (F.col("deviation") > 0))
        .select("submission_id", name.alias("item"), *[F.col(f"p.{quote(k)}") for k in national], "enumerator_code", "price",
                (away / F.col("deviation")).alias("z_score"))
    )
