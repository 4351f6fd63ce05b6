"""Find the boundary features that contain points, through a grid index of their outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of the index's cells in degrees.
CELL = 0.25


def outline_edges(vertices: DataFrame, cell: float = CELL) -> DataFrame:
    """Edges of all rings, listed in every grid cell from which a ray to the east could meet them.

    These are the rows of cells that the edge spans, from the ring's western end to the edge's
    eastern end. A point west of a ring is outside it, so it needs no edges.
    """
    ring = Window.partitionBy("feature_id", "ring_id")
    order = ring.orderBy("seq")
    edges = vertices.dropDuplicates(["feature_id", "ring_id", "seq"]).select(
        "feature_id", "ring_id", "is_hole", F.col("x").alias("x1"), F.col("y").alias("y1"),
        F.coalesce(F.lead("x").over(order), F.first("x").over(order)).alias("x2"),
        F.coalesce(F.lead("y").over(order), F.first("y").over(order)).alias("y2"),
        F.min("x").over(ring).alias("west"),
    ).where("y1 <> y2")
    cells = lambda low, high: F.explode(F.expr(f"sequence(bigint(floor(({low}) / {cell})), bigint(floor(({high}) / {cell})))"))
    return (
        edges.withColumn("row", cells("least(y1, y2)", "greatest(y1, y2)"))
        .withColumn("column", cells("west", "greatest(x1, x2)")).drop("west")
    )


def containing_features(points: DataFrame, vertices: DataFrame, cell: float = CELL) -> DataFrame:
    """``x``, ``y`` and ``feature_id`` of every feature that contains each different point.

    A ring contains a point when a ray to the east crosses it an odd number of times. A feature
    contains it when one of its outer rings does and no hole does.
    """
    placed = points.select("x", "y").where("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)").distinct()
    placed = placed.selectExpr("x", "y", f"bigint(floor(x / {cell})) AS column", f"bigint(floor(y / {cell})) AS row")
    return (
        placed.join(outline_edges(vertices, cell), ["row", "column"])
        .where("(y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)")
        .groupBy("x", "y", "feature_id", "ring_id", "is_hole").agg((F.count("*") % 2 == 1).alias("inside"))
        .where("inside")
        .groupBy("x", "y", "feature_id").agg(F.bool_or(~F.col("is_hole")).alias("outer"), F.bool_or("is_hole").alias("hole"))
        .where("outer AND NOT hole")
        .select("x", "y", "feature_id")
    )


def market_point_placement(locations: DataFrame, features: DataFrame, vertices: DataFrame, layer: str = "county") -> DataFrame:
    """Whether every listed market point lies inside the county it is listed under.

    One row per listed point and county that contains it, or one row if none does. ``status`` is
    ``match``, ``mismatch`` (the names differ as exact text), ``outside`` (of all counties) or ``no_point``.
    """
    found = containing_features(locations, vertices.where(F.col("layer") == layer)).join(
        features.where(F.col("layer") == layer).selectExpr(
            "feature_id", "iso3 AS found_country", "adm1_name AS found_state", "adm2_name AS found_county"),
        "feature_id", "left",
    ).withColumnsRenamed({"x": "point_x", "y": "point_y"})
    status = F.expr("""
        CASE WHEN x IS NULL OR y IS NULL THEN 'no_point' WHEN feature_id IS NULL THEN 'outside'
        WHEN found_country <=> country AND found_state <=> state AND found_county <=> county THEN 'match'
        ELSE 'mismatch' END""")
    return locations.join(found, (F.col("x") == F.col("point_x")) & (F.col("y") == F.col("point_y")), "left").select(
        "country", "state", "county", "location", "x", "y", "feature_id", "found_country", "found_state", "found_county",
        status.alias("status"),
    )
