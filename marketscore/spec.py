"""Scoring configuration.

The market functionality score is driven by column-name patterns, answer codes,
percentage bands and pillar weights. They live here, in one frozen object, so that
the same jobs serve any country, survey form or scoring variant without editing
code.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The market key of the survey: one market per country, round and place.
MARKET_KEYS: tuple[str, ...] = ("country", "survey_round", "state", "county", "location")
# Price baselines are national: one per country and survey round.
NATIONAL_KEYS: tuple[str, ...] = ("country", "survey_round")
# Counties as the unit of analysis.
COUNTY_KEYS: tuple[str, ...] = ("country", "survey_round", "state", "county")


@dataclass(frozen=True)
class OptionFamily:
    """A select-many question stored as one 0/1 column per option."""

    prefix: str
    exclude: tuple[str, ...]


@dataclass(frozen=True)
class Bands:
    """Points for a percentage, tried left to right.

    ``direction='below'`` awards ``points[i]`` when ``p < cuts[i]``;
    ``direction='above'`` awards it when ``p > cuts[i]``. ``otherwise`` applies to
    any other non-NULL value; NULL stays NULL.
    """

    cuts: tuple[float, ...]
    points: tuple[float, ...]
    otherwise: float
    direction: str = "below"


# Percentage bands per indicator (share of vendors -> points).
PHYSICAL_BANDS = Bands((5, 10, 25, 50), (8, 6, 4, 2), 0)
ROAD_BANDS = Bands((5, 10, 25, 50), (4, 3, 2, 1), 0)
SAFETY_BANDS = Bands((5, 10, 20), (3, 2, 1), 0)
FINANCE_BANDS = Bands((10, 25, 50), (9, 6, 3), 0)
VOLATILITY_BANDS = Bands((10, 25, 50), (6, 4, 2), 0)
SUPPLY_CHAIN_BANDS = Bands((5, 10, 25, 50), (12, 9, 6, 3), 0)
FACILITY_BANDS = Bands((5, 10, 25, 50), (4, 3, 2, 1), 0)
STORAGE_BANDS = Bands((10, 25, 50), (3, 2, 1), 0)
PAYMENT_BANDS = Bands((75, 50, 25), (3, 2, 1), 0, "above")
SINGLE_SUPPLIER_BANDS = Bands((75, 50, 25), (0, 1, 2), 3, "above")

# Price level points: the first factor f with market_median > national_median * f
# gives the paired points; at or below half the baseline gives 2.
PRICE_FACTORS: tuple[tuple[float, float], ...] = (
    (1.5, -2.0),
    (1.25, -1.5),
    (1.1, -1.0),
    (0.9, 0.0),
    (0.75, 1.0),
    (0.5, 1.5),
)
PRICE_FLOOR_POINTS = 2.0

# Availability answer -> points; any other answer scores nothing.
AVAILABILITY_POINTS: tuple[tuple[str, float], ...] = (
    ("available", 3.0),
    ("limited", 2.0),
    ("unavailable", 0.0),
)

# Currency holdings that are asked like items but are not goods.
CURRENCY_CODES: tuple[str, ...] = ("usd", "ssp", "sdg", "etb", "ugx", "kes", "cdf", "xaf")

# Storage answers that mean a vendor has no storage in the marketplace.
NO_MARKET_STORAGE: tuple[str, ...] = (
    "no_store_facility_outside",
    "no_store_at_home",
    "other",
    "prefer_not_answer",
)

# Pillar weights and the fixed attainable maxima of their indicators.
WEIGHTS = {
    "accessibility": 25.0,
    "availability": 30.0,
    "affordability": 15.0,
    "resilience": 20.0,
    "infrastructure": 10.0,
}

PILLAR_COLUMNS: tuple[str, ...] = (
    "mfs_accessibility_pillar_score",
    "mfs_availability_pillar_score",
    "mfs_affordability_pillar_score",
    "mfs_resilience_pillar_score",
    "mfs_infrastructure_pillar_score",
)
SCORE_COLUMNS: tuple[str, ...] = PILLAR_COLUMNS + ("mfs_score",)


@dataclass(frozen=True)
class ScoreSpec:
    """Everything that makes one survey form score the way it does.

    ``separator`` joins a select-many question to its option (``_`` in parquet
    exports, ``.`` in CSV headers rewritten by some tools). ``denominators`` is
    ``'standard'`` (availability over 3N price items, resilience over 3S) or
    ``'attainable'`` (availability over the availability items, resilience over
    3S + 3C + 12).
    """

    keys: tuple[str, ...] = MARKET_KEYS
    national_keys: tuple[str, ...] = NATIONAL_KEYS
    separator: str = "_"
    physical: OptionFamily = OptionFamily(
        "accessibility_physical", ("no_issues", "dont_know", "hazardous_buildings", "hazardous_roads")
    )
    safety: OptionFamily = OptionFamily("accessibility_safety", ("no_issues", "dont_know"))
    financial: OptionFamily = OptionFamily("affordability_financial", ("no_issues", "dont_know"))
    supply_chain: OptionFamily = OptionFamily("resilience_supply_chain", ("no_difficulties", "dont_know"))
    payment: OptionFamily = OptionFamily("modalities_which", ("cash", "dont_know"))
    road_option: str = "hazardous_roads"
    building_option: str = "hazardous_buildings"
    social_column: str = "accessibility_social_access"
    volatility_column: str = "affordability_price_volatility"
    storage_column: str = "infrastructure_storage"
    yes_code: str = "yes"
    no_storage_codes: tuple[str, ...] = NO_MARKET_STORAGE
    available_suffix: str = "_available"
    available_exclude: tuple[str, ...] = ("summary", "wholesale")
    currency_codes: tuple[str, ...] = CURRENCY_CODES
    price_marker: str = "_price_unit_ssp"
    stock_suffix: str = "_stock_current"
    duration_suffix: str = "_duration"
    item_exclude: tuple[str, ...] = ("wholesale",)
    single_suffix: str = "_single"
    price_scale: float = 12.0
    weights: dict = field(default_factory=lambda: dict(WEIGHTS))
    denominators: str = "standard"

    @property
    def road_column(self) -> str:
        """The physical-barrier option for hazardous roads, scored on its own."""
        return f"{self.physical.prefix}{self.separator}{self.road_option}"

    @property
    def building_column(self) -> str:
        """The physical-barrier option for hazardous buildings, scored on its own."""
        return f"{self.physical.prefix}{self.separator}{self.building_option}"

    def with_keys(self, keys) -> "ScoreSpec":
        return replace(self, keys=tuple(keys))

    def attainable(self) -> "ScoreSpec":
        return replace(self, denominators="attainable")


DEFAULT_SPEC = ScoreSpec()
