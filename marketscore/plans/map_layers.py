"""Tables that score maps are drawn from.

Drawing itself is left to a renderer; these jobs produce, per market, the point,
the label text, the position on the colour scale and the outline colour. The
location list is a reference table with one row per listed market, so it is
broadcast to the score rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscore.spec import PILLAR_COLUMNS, WEIGHTS

LOCATION_KEY = ["country", "state", "county", "location"]
SCORE_KEY = ["country", "survey_round", "state", "county", "location"]
WGS84 = 4326
MISSING_OUTLINE = "#505050"
SCORED_OUTLINE = "#FFFFFF"


def _first_occurrence(c: Column, literal: str, replacement: str) -> Column:
    """Replace only the first occurrence of ``literal``."""
    return F.regexp_replace(c, r"(?s)^(.*?)\Q" + literal + r"\E", "$1" + replacement)


def clean_market_label(location: Column) -> Column:
    """Display label of a market: drop the first ' Town', then the first '_' becomes a space."""
    return _first_occurrence(_first_occurrence(location, " Town", ""), "_", " ")


def split_market_points(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(points, quarantine): rows with both coordinates as WGS 84 points, and the rows without."""
    has_xy = F.col("x").isNotNull() & F.col("y").isNotNull()
    points = locations.where(has_xy).select(
        *LOCATION_KEY, "x", "y", F.lit(WGS84).cast("int").alias("srid")
    )
    quarantine = locations.where(~has_xy).select(
        *LOCATION_KEY, "label", "x", "y", F.lit("missing_coordinate").alias("reason")
    )
    return points, quarantine


def market_points(locations: DataFrame) -> DataFrame:
    """Validated map points: rows without a coordinate are left out (see ``split_market_points``)."""
    return split_market_points(locations)[0]


def clean_market_labels(locations: DataFrame) -> DataFrame:
    """Labels derived from location names, beside the list's own label."""
    return locations.select(
        *LOCATION_KEY, clean_market_label(F.col("location")).alias("label"), F.col("label").alias("source_label")
    )


def format_score(value: Column) -> Column:
    """Score text: shortest decimal form rounded half to even to one decimal, no trailing '.0'."""
    as_decimal = value.cast("string").try_cast("decimal(38,18)")
    rounded = F.bround(as_decimal, 1).cast("string")
    return F.regexp_replace(rounded, r"\.0$", "")


def score_label(label: Column, value: Column) -> Column:
    """Label text, a newline, then the formatted score; NA stands for a missing part."""
    return F.concat(F.coalesce(label, F.lit("NA")), F.lit("\n"), F.coalesce(format_score(value), F.lit("NA")))


# Label column of the overall score and of each pillar.
LABEL_COLUMNS = {
    "lab_mfs": "mfs_score",
    "lab_access": "mfs_accessibility_pillar_score",
    "lab_avail": "mfs_availability_pillar_score",
    "lab_afford": "mfs_affordability_pillar_score",
    "lab_resil": "mfs_resilience_pillar_score",
    "lab_infra": "mfs_infrastructure_pillar_score",
}


#: Replacements that turn a location's name into its display name on the combined table.
DISPLAY_NAME_CHANGES = ((" Town", ""), ("_", " "), ("Varkal Main", "Varkal-Main"))


def display_name(location: Column, changes=DISPLAY_NAME_CHANGES) -> Column:
    """The name after each (old, new) replacement in turn, of the first occurrence only."""
    for old, new in changes:
        at = F.instr(location, old)
        changed = F.concat(location.substr(F.lit(1), at - 1), F.lit(new), location.substr(at + len(old), F.length(location)))
        location = F.when(at > 0, changed).otherwise(location)
    return location


def located_market_scores(scores: DataFrame, locations: DataFrame, changes=DISPLAY_NAME_CHANGES) -> DataFrame:
    """Every score with its map point, display name and a ready-made label for each of the six maps."""
    located = locate_scores(scores, locations)
    named = F.when(F.col("label").isNotNull(), display_name(F.col("location"), changes))
    labelled = score_labels(located.withColumn("label", named))
    return labelled.select(*SCORE_KEY, *PILLAR_COLUMNS, "mfs_score", "x", "y", "label", *LABEL_COLUMNS)


def score_labels(located: DataFrame) -> DataFrame:
    """Adds the six label texts (name, newline, score) to a located score table."""
    return located.withColumns({lab: score_label(F.col("label"), F.col(c)) for lab, c in LABEL_COLUMNS.items()})


def scale_columns(value: Column, maximum: float) -> list[Column]:
    """Position on a 0-to-maximum diverging scale, the out-of-range flag and the outline colour."""
    inside = (value >= 0) & (value <= F.lit(float(maximum)))
    return [
        F.when(inside, value / F.lit(float(maximum))).alias("scale_position"),
        (~inside).alias("out_of_range"),
        F.when(value.isNull(), F.lit(MISSING_OUTLINE)).otherwise(F.lit(SCORED_OUTLINE)).alias("outline"),
    ]


def locate_scores(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """Scores with their points: every matching location row, or NULL coordinates when none matches."""
    located = locations.select(*LOCATION_KEY, "x", "y", F.lit(True).alias("_matched"))
    joined = scores.join(located, LOCATION_KEY, "left")
    label = F.when(F.col("_matched"), clean_market_label(F.col("location")))
    return joined.withColumn("label", label).drop("_matched")


def overall_score_map_layer(scores: DataFrame, locations: DataFrame) -> DataFrame:
    """Per scored market: point, label, scale position and outline of the overall score map."""
    located = locate_scores(scores, locations)
    mfs = F.col("mfs_score")
    return located.select(
        *SCORE_KEY, "x", "y", mfs, "label",
        score_label(F.col("label"), mfs).alias("lab_mfs"),
        *scale_columns(mfs, 100.0),
    )


def pillar_title(pillar: Column) -> Column:
    """Legend title: the pillar name with a capital first letter."""
    return F.concat(F.upper(F.substring(pillar, 1, 1)), F.substring(pillar, 2, 1 << 20),
                    F.lit(" Pillar of Market Functionality Score"))


def pillar_map_layers(scores: DataFrame, locations: DataFrame, weights=None) -> DataFrame:
    """The five pillar maps' tables: one row per scored market and pillar."""
    weights = weights or WEIGHTS
    located = locate_scores(scores, locations)
    pillars = F.array(*[
        F.struct(F.split_part(F.lit(c), F.lit("_"), F.lit(2)).alias("pillar"), F.col(c).alias("value"),
                 F.lit(float(weights[c.split("_")[1]])).alias("pillar_max"))
        for c in PILLAR_COLUMNS
    ])
    long = located.select(*SCORE_KEY, "x", "y", "label", F.inline(pillars))
    value, maximum = F.col("value"), F.col("pillar_max")
    inside = (value >= 0) & (value <= maximum)
    return long.select(
        *SCORE_KEY, "pillar", "x", "y", "value", "pillar_max", "label",
        score_label(F.col("label"), value).alias("lab"),
        F.when(inside, value / maximum).alias("scale_position"),
        (~inside).alias("out_of_range"),
        F.when(value.isNull(), F.lit(MISSING_OUTLINE)).otherwise(F.lit(SCORED_OUTLINE)).alias("outline"),
        pillar_title(F.col("pillar")).alias("title"),
    )
