"""Column expressions shared by every indicator.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Each is written as Spark SQL text and turned into a Column with one
``F.expr`` call: composing the same expression from Column objects costs one
round trip to the JVM per node, which for the wide scoring plan (hundreds of
CASE branches) took longer than scoring a small survey.

NULL handling is explicit: ``sum`` and ``greatest`` skip NULLs and
``CASE ... ELSE 0`` turns NULL into 0, and either would silently change a market's
score. Inputs are column names; numbers are written as double literals (``1.5D``)
so comparisons happen in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketscore.operators.columns import quote
from marketscore.spec import PRICE_FACTORS, PRICE_FLOOR_POINTS, Bands


def col(name: str) -> Column:
    """A column by its literal name (dots and spaces allowed)."""
    return F.col(quote(name))


def num(value: float) -> str:
    """A double literal."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_selected_sql(columns) -> str:
    cols = [quote(c) for c in columns]
    if not cols:
        raise ValueError("any_selected needs at least one option column")
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    hits = " OR ".join(f"{c} = 1" for c in cols)
    return f"CASE WHEN {nulls} THEN CAST(NULL AS INT) WHEN {hits} THEN 1 ELSE 0 END"


def any_selected(columns) -> Column:
    """1 when any option column is 1, 0 when none is, NULL when any is NULL."""
    return F.expr(any_selected_sql(columns))


def answer_flag(column: str, codes) -> Column:
    """1 when the answer is exactly one of ``codes``, 0 for other text, NULL for NULL."""
    if isinstance(codes, str):
        codes = [codes]
    return F.expr(f"CAST({quote(column)} IN ({', '.join(text(c) for c in codes)}) AS INT)")


def rounded_percent_sql(k: str, n: str) -> str:
    """100 * k / n rounded to one decimal, halves to even, exactly; NULL when n is 0.

    Works in integer tenths (``q = 1000k div n``, remainder ``r``), so 4.95 rounds
    to 5.0 and 6.25 to 6.2 without binary floating point error.
    """
    scaled = f"(CAST({k} AS BIGINT) * 1000)"
    n = f"CAST({n} AS BIGINT)"
    q, r = f"({scaled} div {n})", f"({scaled} % {n})"
    up = f"(2 * {r} > {n} OR (2 * {r} = {n} AND {q} % 2 = 1))"
    return f"CASE WHEN {n} > 0 THEN ({q} + CASE WHEN {up} THEN 1 ELSE 0 END) / 10.0D END"


def rounded_percent(k: str, n: str) -> Column:
    return F.expr(rounded_percent_sql(quote(k), quote(n)))


def band_sql(p: str, bands: Bands) -> str:
    """Points for a percentage held in column ``p``; NULL stays NULL."""
    ref = quote(p)
    op = "<" if bands.direction == "below" else ">"
    arms = " ".join(f"WHEN {ref} {op} {num(cut)} THEN {num(points)}" for cut, points in zip(bands.cuts, bands.points))
    return f"CASE {arms} WHEN {ref} IS NOT NULL THEN {num(bands.otherwise)} END"


def band_score(p: str, bands: Bands) -> Column:
    return F.expr(band_sql(p, bands))


def category_sql(value: str, mapping) -> str:
    """Points for a category; unknown categories and NULL give NULL."""
    arms = " ".join(f"WHEN {text(code)} THEN {num(points)}" for code, points in mapping)
    return f"CASE {quote(value)} {arms} END"


def category_score(value: str, mapping) -> Column:
    return F.expr(category_sql(value, mapping))


def price_level_sql(price: str, baseline: str) -> str:
    """-2 to 2 points for a market price against its national baseline.

    Compares ``price > baseline * factor`` in doubles, as written, rather than a
    ratio, so a zero baseline is handled and edges fall the same way everywhere.
    """
    m, b = quote(price), quote(baseline)
    arms = " ".join(f"WHEN {m} > {b} * {num(f)} THEN {num(p)}" for f, p in PRICE_FACTORS)
    return f"CASE {arms} WHEN {m} IS NOT NULL AND {b} IS NOT NULL THEN {num(PRICE_FLOOR_POINTS)} END"


def price_level_score(price: str, baseline: str) -> Column:
    return F.expr(price_level_sql(price, baseline))


def restock_margin_sql(stock: str, duration: str) -> str:
    """3 if stock outlasts restocking by more than 3 days, 2 if by more than 0, 1 if even, 0 if short."""
    d = f"(CAST({quote(stock)} AS DOUBLE) - CAST({quote(duration)} AS DOUBLE))"
    return f"CASE WHEN {d} > 3.0D THEN 3.0D WHEN {d} > 0.0D THEN 2.0D WHEN {d} = 0.0D THEN 1.0D WHEN {d} < 0.0D THEN 0.0D END"


def restock_margin_score(stock: str, duration: str) -> Column:
    return F.expr(restock_margin_sql(stock, duration))


def row_total_sql(terms, skip_nulls: bool) -> str:
    """Sum across a row of SQL terms: skipping NULLs (all-NULL gives 0) or strict (any NULL gives NULL)."""
    terms = [f"coalesce({t}, 0.0D)" if skip_nulls else f"({t})" for t in terms]
    return "(" + " + ".join(terms) + ")"


def row_total(columns, skip_nulls: bool) -> Column:
    """Sum across the named columns."""
    return F.expr(row_total_sql([quote(c) for c in columns], skip_nulls))


def rescale_sql(x: str, lo: float, hi: float, scale: float) -> str:
    """(x - lo) * scale / (hi - lo) on fixed bounds, without clamping."""
    return f"(({x} - {num(lo)}) * {num(scale)} / {num(hi - lo)})"


def weighted_sql(total: str, maximum: float, weight: float) -> str:
    """A pillar: its indicator total as a share of the maximum, times the weight."""
    return f"({total} / {num(maximum)} * {num(weight)})"
