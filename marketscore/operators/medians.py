"""Exact medians and modes of many columns per group, from counts.

Medians come from nested histograms. The first one counts coarse price steps, which map-side grouping reduces to a few rows
per group. Its running counts show in which step the middle of a group lies. Only the
values inside that step are then counted one by one, so no group is ever sorted or
gathered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscore.functions.expressions import col

#: Steps that a doubling of the value is divided into.
STEPS_PER_DOUBLING = 4
#: Above the step of every positive value's logarithm, so that steps keep the order of values around 0.
_ZERO_STEP = STEPS_PER_DOUBLING * 1100


def step_sql(value: str) -> str:
    """SQL for the histogram step of a double: never smaller for a larger value, NULL for NULL."""
    def size(x: str) -> str:
        return f"CAST(floor(least(log2({x}), 1030D) * {STEPS_PER_DOUBLING}) AS INT) + {_ZERO_STEP}"

    return (
        f"CASE WHEN isnan({value}) THEN {3 * _ZERO_STEP} WHEN {value} > 0 THEN {size(value)}"
        f" WHEN {value} < 0 THEN -({size(f'-{value}')}) WHEN {value} = 0 THEN 0 END"
    )


def group_id(keys) -> tuple[Column, Column]:
    """128 bits that stand for a group's key values: two numbers are cheaper to group by than many texts."""
    marked = [F.struct(F.lit(i), col(k)) for i, k in enumerate(keys)]
    return F.xxhash64(*marked).alias("group_high"), F.xxhash64(F.lit(len(marked)), *reversed(marked)).alias("group_low")


def _at(rank: str, value: str) -> Column:
    return F.max(F.when(F.expr(f"until - n < {rank} AND {rank} <= until"), F.col(value)))


LOW, HIGH = "(total + 1) div 2", "total div 2 + 1"
IDS = ["group_high", "group_low"]
GROUP = [*IDS, "item"]


def middle_steps(counts: DataFrame) -> DataFrame:
    """Per group and item: the ``total``, the steps that hold the middle values and the count ``before`` them."""
    whole = Window.partitionBy(*GROUP)
    ranked = counts.withColumn("until", F.sum("n").over(whole.orderBy("step"))).withColumn("total", F.sum("n").over(whole))
    return ranked.groupBy(*GROUP).agg(
        F.max("total").alias("total"), _at(LOW, "step").alias("low"), _at(HIGH, "step").alias("high"),
        F.max(F.expr(f"CASE WHEN until - n < {LOW} AND {LOW} <= until THEN until - n END")).alias("before"),
    )


def _by_item(table: DataFrame, cells: list[Column]) -> DataFrame:
    """One row per group row and cell; ``item`` is the cell's place in the list."""
    items = table.select(*IDS, *[cell.alias(str(i)) for i, cell in enumerate(cells)])
    return items.unpivot(IDS, [str(i) for i in range(len(cells))], "item", "cell").withColumn("item", F.col("item").cast("int"))


def medians(rows: DataFrame, keys, columns) -> DataFrame:
    """Exact median of each column per group.

    Returns the group's id (see ``group_id``), ``item`` (the column's place in ``columns``),
    ``median`` (middle two averaged, NULL without values) and ``total``, the number of values.
    """
    places = range(len(columns))
    values = [f"value_{i}" for i in places]
    wide = rows.select(
        *group_id(keys),
        *[col(c).cast("double").alias(value) for value, c in zip(values, columns)],
    )

    steps = _by_item(wide, [F.col(value) for value in values]).withColumn("step", F.expr(step_sql("cell")))
    middle = middle_steps(steps.groupBy(*GROUP, "step").agg(F.count("step").alias("n")))
    spans = middle.groupBy(*IDS).agg(
        *[F.max(F.when(F.col("item") == i, F.col(end))).alias(f"{end}_{i}") for i in places for end in ("low", "high")]
    )
    inside = _by_item(wide.join(spans, IDS), [
        F.struct(F.col(value).alias("value"), F.col(f"low_{i}").alias("low"), F.col(f"high_{i}").alias("high"))
        for i, value in enumerate(values)
    ]).select(*GROUP, "cell.*").where(f"{step_sql('value')} BETWEEN low AND high")
    counted = inside.groupBy(*GROUP, "value").agg(F.count("*").alias("n"))
    # What lies before the middle steps comes first, as the row without a value.
    start = middle.select(*GROUP, F.lit(None).cast("double").alias("value"), F.coalesce("before", F.lit(0)).alias("n"), "total")
    whole = Window.partitionBy(*GROUP)
    ranked = (
        start.unionByName(counted, allowMissingColumns=True)
        .withColumn("until", F.sum("n").over(whole.orderBy("value")))
        .withColumn("total", F.max("total").over(whole))
    )
    return ranked.groupBy(*GROUP).agg(
        ((_at(LOW, "value") + _at(HIGH, "value")) / 2).alias("median"), F.max("total").alias("total")
    )


def modes(rows: DataFrame, keys, columns) -> DataFrame:
    """Most frequent text of each column per group (of equals the first in order) and how many texts there are.

    Returns the group's id, ``item`` (the column's place in ``columns``), ``answer`` and ``n``.
    Answers are counted before the shuffle, so a task gets one row per different answer.
    """
    counts = (
        _by_item(rows.select(*group_id(keys), *[col(c).cast("string").alias(f"text_{i}") for i, c in enumerate(columns)]),
                 [F.col(f"text_{i}") for i in range(len(columns))])
        .groupBy(*GROUP, "cell").agg(F.count("cell").alias("n"))
    )
    best = F.min(F.when(F.col("cell").isNotNull(), F.struct((-F.col("n")).alias("rank"), "cell")))
    return counts.groupBy(*GROUP).agg(best["cell"].alias("answer"), F.sum("n").alias("n"))


def name_groups(results: DataFrame, rows: DataFrame, keys, items, *columns: Column) -> DataFrame:
    """The key values and item names of results by group id, with the given columns."""
    groups = rows.select(*[col(k) for k in keys]).distinct().select(*[col(k) for k in keys], *group_id(keys))
    name = F.element_at(F.array(*[F.lit(item) for item in items]), F.col("item") + 1).alias("item")
    return groups.join(results, IDS).select(*[col(k) for k in keys], name, *columns)
