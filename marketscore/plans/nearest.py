"""The closest working market of every market that works poorly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.plans.map_layers import LOCATION_KEY, SCORE_KEY

EARTH_RADIUS_KM = 6371.0
#: Edge of the smallest cubes in km. Each next level doubles it; one cube of the last holds the whole globe.
SMALLEST_CUBE_KM = 25.0
TOP_LEVEL = 9
WORKING_SCORE = 50.0

_DISTANCE = f"""
    2 * {EARTH_RADIUS_KM}D * asin(least(1D, sqrt(pow(sin(radians(to_y - y) / 2), 2)
    + cos(radians(y)) * cos(radians(to_y)) * pow(sin(radians(to_x - x) / 2), 2))))"""


def _cube(level: str, shifts: tuple[str, str, str] = ("0", "0", "0")) -> list[str]:
    """The cube of a level that a point on the globe lies in, moved by ``shifts`` cubes."""
    axes = ("cos(radians(y)) * cos(radians(x))", "cos(radians(y)) * sin(radians(x))", "sin(radians(y))")
    side = f"({SMALLEST_CUBE_KM}D * pow(2, {level}))"
    return [
        f"int(floor(({axis} + 1) * {EARTH_RADIUS_KM}D / {side})) + {shift} AS cube_{i}"
        for i, (axis, shift) in enumerate(zip(axes, shifts))
    ]


def nearest_working_market(scores: DataFrame, locations: DataFrame, working: float = WORKING_SCORE) -> DataFrame:
    """For each market below ``working`` points, the closest of its country and round that reaches them.

    ``scores`` holds one row per market and round. Distances are great-circle kilometres between any
    listed points of the two; ties go to the first by state, county and location. A market without a point, or
    without a working market that has one, gets NULLs.

    Points lie in cubes of doubling size. If a market's cube holds a working market, the closest one lies
    within the cube's diagonal, so it stands in the cubes around the point one level up. Only those
    are compared, and the smallest such cube decides the level.
    """
    points = locations.select(*LOCATION_KEY, "x", "y").where(
        "x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)").distinct()
    placed = scores.select(*SCORE_KEY, "mfs_score").join(points, LOCATION_KEY)
    group = ["country", "survey_round"]
    cube = [*group, "level", "cube_0", "cube_1", "cube_2"]
    targets = (
        placed.where(F.col("mfs_score") >= working)
        .withColumn("level", F.explode(F.expr(f"sequence(0, {TOP_LEVEL + 1})")))
        .selectExpr(*group, "level", *_cube("level"), "state AS nearest_state", "county AS nearest_county",
                    "location AS nearest_location", "mfs_score AS nearest_score", "x AS to_x", "y AS to_y")
    )
    asking = placed.where(F.col("mfs_score") < working).drop("mfs_score")
    start = (
        asking.withColumn("level", F.explode(F.expr(f"sequence(0, {TOP_LEVEL})")))
        .selectExpr(*SCORE_KEY, "x", "y", "level", *_cube("level"))
        .join(targets.select(*cube).distinct(), cube, "left_semi")
        .groupBy(*SCORE_KEY, "x", "y").agg((F.min("level") + 1).alias("level"))
    )
    around = "explode(array(-1, 0, 1))"
    near = (
        start.selectExpr("*", f"{around} AS i").selectExpr("*", f"{around} AS j").selectExpr("*", f"{around} AS k")
        .selectExpr(*SCORE_KEY, "x", "y", "level", *_cube("level", ("i", "j", "k")))
        .join(targets, cube)
        .groupBy(*SCORE_KEY)
        .agg(F.expr(f"""min(struct({_DISTANCE} AS distance_km, nearest_state, nearest_county, nearest_location,
                        nearest_score))""").alias("near"))
    )
    return (
        scores.where(F.col("mfs_score") < working).select(*SCORE_KEY, "mfs_score").join(near, SCORE_KEY, "left")
        .select(*SCORE_KEY, "mfs_score", "near.nearest_state", "near.nearest_county", "near.nearest_location",
                "near.nearest_score", "near.distance_km")
    )
