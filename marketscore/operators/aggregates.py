"""Grouped aggregates with the NULL policies the score needs.

Counts and sums are fixed-width hash aggregates: Spark combines them map-side, so a
market holding a third of all rows still reaches the shuffle as one partial row per
task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.functions.expressions import col, rounded_percent_sql
from marketscore.operators.columns import quote


def share_strict(flag: str, n_rows: str = "n_rows") -> Column:
    """Percent of all rows flagged; NULL if any row's flag is NULL (inputs from ``flag_counts``)."""
    n, k, rows = quote(f"{flag}__n"), quote(f"{flag}__k"), quote(n_rows)
    return F.expr(f"CASE WHEN {n} = {rows} THEN {rounded_percent_sql(k, rows)} END")


def share_of_all(flag: str, n_rows: str = "n_rows") -> Column:
    """Percent of all rows flagged; a NULL flag counts as not flagged."""
    return F.expr(rounded_percent_sql(quote(f"{flag}__k"), quote(n_rows)))


def share_of_answered(flag: str) -> Column:
    """Percent of the non-NULL answers that are flagged; NULL when nobody answered."""
    return F.expr(rounded_percent_sql(quote(f"{flag}__k"), quote(f"{flag}__n")))


def any_vendor(flag: str, n_rows: str = "n_rows") -> Column:
    """Whether any row is flagged; NULL if any flag is NULL, even beside a yes."""
    n, k, rows = quote(f"{flag}__n"), quote(f"{flag}__k"), quote(n_rows)
    return F.expr(f"CASE WHEN {n} = {rows} THEN {k} > 0 END")


def flag_counts(rows: DataFrame, keys, flags) -> DataFrame:
    """Per group: ``n_rows`` and, per flag, ``<flag>__n`` (non-NULL) and ``<flag>__k`` (equal to 1)."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, expr in flags.items():
        aggs.append(F.count(expr).alias(f"{name}__n"))
        aggs.append(F.count_if(expr == 1).alias(f"{name}__k"))
    return rows.groupBy(*[col(k) for k in keys]).agg(*aggs)


def unpivot_items(rows: DataFrame, keys, items: dict[str, dict[str, Column]]) -> DataFrame:
    """One row per input row and item, with one column per measure.

    ``items`` maps an item name to ``{measure: expression}``; a measure an item does
    not have is NULL. NULL values are kept, so every group stays present.
    """
    measures: list[str] = []
    for exprs in items.values():
        for m in exprs:
            if m not in measures:
                measures.append(m)
    structs = []
    for item, exprs in items.items():
        fields = [F.lit(item).alias("item")]
        for m in measures:
            fields.append((exprs[m] if m in exprs else F.lit(None)).alias(m))
        structs.append(F.struct(*fields))
    return rows.select(*[col(k) for k in keys], F.inline(F.array(*structs)))


def merge_on_keys(frames, keys) -> DataFrame:
    """Combine per-group tables that each hold one row per group and distinct columns.

    A union followed by one grouping: a single shuffle for any number of tables, and
    NULL key values meet each other as grouping treats them as one value, which an
    equi-join would not.
    """
    frames = list(frames)
    names: list[str] = []
    for f in frames:
        names += [c for c in f.columns if c not in keys and c not in names]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.groupBy(*[col(k) for k in keys]).agg(*[F.max(col(c)).alias(c) for c in names])
