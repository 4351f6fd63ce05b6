"""Column families of the wide survey table, found from column names alone.

The survey form decides which items and options exist, so every scoring job looks
its inputs up by name pattern. The item counts that scale two pillars (N price
items, S stocked items) follow from this catalogue, without reading any data.
"""

from __future__ import annotations

from dataclasses import dataclass

from marketscore.spec import DEFAULT_SPEC, OptionFamily, ScoreSpec


class MissingFamilyError(ValueError):
    """A scoring family matched no column of the survey table."""


def quote(name: str) -> str:
    """Backtick-quote a column name so dots in it are not read as struct access."""
    return "`" + name.replace("`", "``") + "`"


def select_family(df, keys, contains=(), ends_with=(), exclude=()):
    """The key columns and the columns matching a name pattern, in schema order.

    A column matches when it contains one of ``contains`` or ends with one of
    ``ends_with``, and contains none of ``exclude``; tests are exact and
    case-sensitive.
    """
    names = [
        c for c in df.columns
        if c not in keys
        and (any(p in c for p in contains) or any(c.endswith(p) for p in ends_with))
        and not any(x in c for x in exclude)
    ]
    return df.select(*[quote(c) for c in list(keys) + names])


def option_columns(columns, family: OptionFamily, spec: ScoreSpec = DEFAULT_SPEC) -> list[str]:
    """Option columns of a select-many family, in schema order."""
    marker = family.prefix + spec.separator
    return [c for c in columns if marker in c and not any(x in c for x in family.exclude)]


def _excluded(name: str, spec: ScoreSpec) -> bool:
    return any(x in name for x in spec.item_exclude)


def availability_columns(columns, spec: ScoreSpec = DEFAULT_SPEC) -> list[tuple[str, str]]:
    """(item, column) for every availability question, skipping currencies and summaries."""
    currencies = tuple(code + spec.available_suffix for code in spec.currency_codes)
    out = []
    for c in columns:
        if not c.endswith(spec.available_suffix):
            continue
        if any(x in c for x in spec.available_exclude) or any(cur in c for cur in currencies):
            continue
        out.append((c[: -len(spec.available_suffix)], c))
    return out


def price_columns(columns, spec: ScoreSpec = DEFAULT_SPEC) -> list[tuple[str, str]]:
    """(item, column) for every unit price column."""
    return [
        (c.split(spec.price_marker)[0], c)
        for c in columns
        if spec.price_marker in c and not _excluded(c, spec)
    ]


def stock_columns(columns, spec: ScoreSpec = DEFAULT_SPEC) -> list[tuple[str, str, str]]:
    """(item, stock column, duration column) for every stocked item.

    The duration column is the one starting with ``<item>_`` and ending with the
    duration suffix, so that ``sugar`` does not pick up ``brown_sugar``.
    """
    durations = [c for c in columns if c.endswith(spec.duration_suffix) and not _excluded(c, spec)]
    out = []
    for c in columns:
        if not c.endswith(spec.stock_suffix) or _excluded(c, spec):
            continue
        item = c[: -len(spec.stock_suffix)].replace(spec.available_suffix, "")
        match = next((d for d in durations if d.startswith(item + "_")), None)
        if match is None:
            raise MissingFamilyError(f"no restock duration column for stocked item {item!r}")
        out.append((item, c, match))
    return out


def single_supplier_columns(columns, spec: ScoreSpec = DEFAULT_SPEC) -> list[str]:
    """Yes/no questions on reliance on a single supplier, one per category."""
    return [c for c in columns if c.endswith(spec.single_suffix)]


@dataclass(frozen=True)
class SurveyLayout:
    """All column families of one survey table, resolved once from its schema."""

    physical: tuple[str, ...]
    safety: tuple[str, ...]
    financial: tuple[str, ...]
    supply_chain: tuple[str, ...]
    payment: tuple[str, ...]
    availability: tuple[tuple[str, str], ...]
    prices: tuple[tuple[str, str], ...]
    stocks: tuple[tuple[str, str, str], ...]
    singles: tuple[str, ...]

    @property
    def n_price_items(self) -> int:
        return len(self.prices)

    @property
    def n_stock_items(self) -> int:
        return len(self.stocks)

    @property
    def n_availability_items(self) -> int:
        return len(self.availability)

    def scoring_columns(self, spec: ScoreSpec = DEFAULT_SPEC) -> list[str]:
        """Every survey column an indicator reads (keys excluded)."""
        cols = [*self.physical, *self.safety, *self.financial, *self.supply_chain, *self.payment,
                *[c for _, c in self.availability], *[c for _, c in self.prices],
                *[c for _, s, d in self.stocks for c in (s, d)], *self.singles,
                spec.road_column, spec.building_column, spec.social_column,
                spec.volatility_column, spec.storage_column]
        return list(dict.fromkeys(cols))

    def items(self) -> list[str]:
        """Union of availability, price and stocked items, in first-seen order."""
        seen: dict[str, None] = {}
        for item, _ in self.availability:
            seen.setdefault(item)
        for item, _ in self.prices:
            seen.setdefault(item)
        for item, _, _ in self.stocks:
            seen.setdefault(item)
        return list(seen)


def survey_layout(columns, spec: ScoreSpec = DEFAULT_SPEC, strict: bool = True) -> SurveyLayout:
    """Resolve every family; with ``strict`` an empty family is an error, not a silent zero."""
    columns = list(columns)
    layout = SurveyLayout(
        physical=tuple(option_columns(columns, spec.physical, spec)),
        safety=tuple(option_columns(columns, spec.safety, spec)),
        financial=tuple(option_columns(columns, spec.financial, spec)),
        supply_chain=tuple(option_columns(columns, spec.supply_chain, spec)),
        payment=tuple(option_columns(columns, spec.payment, spec)),
        availability=tuple(availability_columns(columns, spec)),
        prices=tuple(price_columns(columns, spec)),
        stocks=tuple(stock_columns(columns, spec)),
        singles=tuple(single_supplier_columns(columns, spec)),
    )
    if strict:
        for name in ("physical", "safety", "financial", "supply_chain", "payment",
                     "availability", "prices", "stocks", "singles"):
            if not getattr(layout, name):
                raise MissingFamilyError(f"survey family {name!r} matches no column")
        for col in (spec.road_column, spec.building_column, spec.social_column,
                    spec.volatility_column, spec.storage_column):
            if col not in columns:
                raise MissingFamilyError(f"survey column {col!r} is missing")
    return layout


def column_catalogue(columns, spec: ScoreSpec = DEFAULT_SPEC) -> list[tuple[str, str, str | None, int]]:
    """(column_name, family, item, position) for every family a column belongs to."""
    columns = list(columns)
    position = {c: i for i, c in enumerate(columns)}
    rows: list[tuple[str, str, str | None, int]] = []
    for family_name, family in (
        ("physical_option", spec.physical),
        ("safety_option", spec.safety),
        ("financial_option", spec.financial),
        ("supply_option", spec.supply_chain),
        ("payment_option", spec.payment),
    ):
        rows += [(c, family_name, None, position[c]) for c in option_columns(columns, family, spec)]
    rows += [(c, "availability", item, position[c]) for item, c in availability_columns(columns, spec)]
    rows += [(c, "price", item, position[c]) for item, c in price_columns(columns, spec)]
    for item, stock, duration in stock_columns(columns, spec):
        rows.append((stock, "stock", item, position[stock]))
        rows.append((duration, "duration", item, position[duration]))
    rows += [(c, "single", None, position[c]) for c in single_supplier_columns(columns, spec)]
    return sorted(rows, key=lambda r: (r[3], r[1]))
