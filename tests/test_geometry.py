"""Boundary measures on shapes whose answers are known, and clipping against brute force."""

import pytest
from pyspark.sql import functions as F

from marketscore.plans.geometry import Box, area_centroids, boundary_rings, crop_to_extent, layer_extent, neighbour_country_labels

SCHEMA = "layer string, feature_id bigint, ring_id int, is_hole boolean, seq int, x double, y double"


def ring(layer, fid, rid, hole, pts, reverse=False):
    pts = list(reversed(pts)) if reverse else list(pts)
    pts = pts + [pts[0]]
    return [(layer, fid, rid, hole, i, float(x), float(y)) for i, (x, y) in enumerate(pts)]


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4)]
HOLE = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5)]


def test_crop_square(spark):
    v = spark.createDataFrame(ring("county", 1, 0, False, SQUARE), SCHEMA)
    row = crop_to_extent(v, "county", Box(2, -1, 6, 3)).first()
    assert row["area"] == pytest.approx(6.0)
    assert (row["xmin"], row["ymin"], row["xmax"], row["ymax"]) == (2.0, 0.0, 4.0, 3.0)


def test_crop_drops_outside_and_edge_only(spark):
    rows = ring("county", 1, 0, False, SQUARE) + ring("county", 2, 0, False, [(10, 10), (11, 10), (11, 11)])
    rows += ring("county", 3, 0, False, [(6, 0), (8, 0), (8, 2), (6, 2)])
    v = spark.createDataFrame(rows, SCHEMA)
    got = {r["feature_id"] for r in crop_to_extent(v, "county", Box(4, 0, 6, 3)).collect()}
    assert got == set()
    got = {r["feature_id"] for r in crop_to_extent(v, "county", Box(3, 0, 7, 3)).collect()}
    assert got == {1, 3}


def test_crop_bounds_only_what_is_inside(spark):
    """Expected bounds are read off the drawn shapes."""
    c_shape = [(8, 0), (12, 0), (12, 9), (8, 9), (8, 7), (11, 7), (11, 5), (8, 5)]
    rows = ring("county", 1, 0, False, c_shape)  # an arm below y=5 and one from y=7, joined right of the box
    rows += ring("county", 2, 0, False, [(1, 1), (3, 1), (3, 2), (1, 2)])
    rows += ring("county", 2, 1, False, [(10, 3), (12, 3), (12, 4), (10, 4)], reverse=True)  # touches the box
    rows += ring("county", 3, 0, False, [(5, 5), (5 + 5e-7, 5), (5 + 5e-7, 5 + 5e-7), (5, 5 + 5e-7)])
    rows += ring("county", 4, 0, False, [(-5, -5), (20, -5), (20, 20), (-5, 20)], reverse=True)  # holds the box
    rows += ring("county", 5, 0, False, [(10, 0), (13, -1), (13, 3)])  # touches at a corner and along nothing
    rows += ring("county", 6, 0, False, [(0, 0), (10, 0), (10, 6), (0, 6)])
    rows += ring("county", 6, 1, True, [(0, 0), (10, 0), (10, 2), (0, 2)])  # a hole along the box's side
    v = spark.createDataFrame(rows, SCHEMA)
    got = {r["feature_id"]: tuple(r)[1:] for r in crop_to_extent(v, "county", Box(0, 0, 10, 6)).collect()}
    assert set(got) == {1, 2, 3, 4, 6}
    assert got[1] == pytest.approx((10, 8, 0, 10, 5))
    assert got[2] == pytest.approx((2, 1, 1, 3, 2))
    assert got[3][0] == pytest.approx(25e-14, rel=1e-6)
    assert got[4] == pytest.approx((60, 0, 0, 10, 6))
    assert got[6] == pytest.approx((40, 0, 2, 10, 6))


def test_neighbour_labels_sit_at_centroids(spark):
    features = spark.createDataFrame(
        [(1, "state", "Home", "HOM", None), (2, "country", "Home", "HOM", "Home"), (3, "country", "East", "EAS", "East"),
         (4, "country", "Far", "FAR", "Far"), (5, "country", "Claimed", "CLA", None)],
        "feature_id long, layer string, adm0_name string, iso3 string, map_lab string",
    ).withColumn("disp_area", F.lit("NO"))
    rows = ring("state", 1, 0, False, SQUARE) + ring("country", 2, 0, False, SQUARE)
    rows += ring("country", 3, 0, False, [(4, 0), (9, 0), (9, 2), (4, 2)])
    rows += ring("country", 4, 0, False, [(5, 0), (9, 0), (9, 2), (5, 2)])
    rows += ring("country", 5, 0, False, [(0, 4), (4, 4), (4, 9), (0, 9)])
    v = spark.createDataFrame(rows, SCHEMA)
    labels = neighbour_country_labels(features, v, "HOM", 1.0, "Disputed", {"East": "E"}).collect()
    got = {r["feature_id"]: (r["location_label"], r["x"], r["y"]) for r in labels}
    assert got == {3: ("E", 4.5, 1.0), 5: ("Disputed", 2.0, 4.5)}


def test_hole_and_direction(spark):
    rows = ring("country", 1, 0, False, SQUARE, reverse=True) + ring("country", 1, 1, True, HOLE)
    v = spark.createDataFrame(rows, SCHEMA)
    row = area_centroids(v).first()
    assert row["area"] == pytest.approx(15.0)
    assert row["x"] == pytest.approx(31 / 15) and row["y"] == pytest.approx(31 / 15)
    dirs = {r["ring_id"]: r["direction"] for r in boundary_rings(v).collect()}
    assert dirs == {0: "cw", 1: "ccw"}


def test_island_adds_to_area(spark):
    rows = ring("country", 1, 0, False, SQUARE) + ring("country", 1, 1, False, [(10, 0), (12, 0), (12, 2), (10, 2)])
    row = area_centroids(spark.createDataFrame(rows, SCHEMA)).first()
    assert row["area"] == pytest.approx(20.0)
    assert row["x"] == pytest.approx((16 * 2 + 4 * 11) / 20)


def test_ring_checks(spark):
    rows = ring("state", 1, 0, False, SQUARE)
    broken = [r for r in ring("state", 2, 0, False, SQUARE) if r[4] != 2]
    open_ring = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6]) for r in ring("state", 3, 0, False, SQUARE)][:-1]
    v = spark.createDataFrame(rows + broken + open_ring, SCHEMA)
    got = {r["feature_id"]: (r["seq_ok"], r["closed"], r["vertex_count"]) for r in boundary_rings(v).collect()}
    assert got == {1: (True, True, 5), 2: (False, True, 4), 3: (True, False, 4)}


def test_layer_extent_frame(spark):
    v = spark.createDataFrame(ring("state", 1, 0, False, SQUARE), SCHEMA)
    row = layer_extent(v, 0.5).first()
    frame = [(p["x"], p["y"]) for p in row["frame"]]
    assert frame == [(-0.5, -0.5), (4.5, -0.5), (4.5, 4.5), (-0.5, 4.5), (-0.5, -0.5)]


def test_crop_matches_grid_estimate(spark, data_root):
    import numpy as np
    import pandas as pd

    v = spark.read.parquet(f"{data_root}/sf0.001/boundary_vertices.parquet")
    box = Box(21.0, 3.0, 25.0, 7.0)
    got = {r["feature_id"]: r["area"] for r in crop_to_extent(v, "county", box).collect()}
    pdf = v.where(F.col("layer") == "county").toPandas()
    xs = np.linspace(21.0, 25.0, 401)[:-1] + 0.005
    ys = np.linspace(3.0, 7.0, 401)[:-1] + 0.005
    gx, gy = np.meshgrid(xs, ys)
    cell = 0.01 * 0.01
    for fid, feature in pdf.groupby("feature_id"):
        inside = np.zeros(gx.shape, dtype=int)
        for (_, hole), r in feature.groupby(["ring_id", "is_hole"]):
            r = r.sort_values("seq")
            px, py = r["x"].to_numpy(), r["y"].to_numpy()
            crossing = np.zeros(gx.shape, dtype=bool)
            for i in range(len(px) - 1):
                x1, y1, x2, y2 = px[i], py[i], px[i + 1], py[i + 1]
                cond = (y1 > gy) != (y2 > gy)
                with np.errstate(divide="ignore", invalid="ignore"):
                    xint = x1 + (gy - y1) * (x2 - x1) / (y2 - y1)
                crossing ^= cond & (gx < xint)
            inside += np.where(crossing, -1 if hole else 1, 0)
        estimate = inside.sum() * cell
        if estimate > 0.05:
            assert fid in got
            assert got[fid] == pytest.approx(estimate, rel=0.05, abs=0.01)
        elif fid in got:
            assert got[fid] == pytest.approx(estimate, abs=0.05)
    assert pd.Series(got).ge(0).all()


def test_check_boundaries_raises_on_gaps(spark):
    from marketscore.plans.geometry import InvalidBoundaryError, check_boundaries

    good = spark.createDataFrame(ring("state", 1, 0, False, SQUARE), SCHEMA)
    assert check_boundaries(good) is good
    gapped = spark.createDataFrame([r for r in ring("county", 2, 0, False, SQUARE) if r[4] != 1], SCHEMA)
    with pytest.raises(InvalidBoundaryError, match="county"):
        check_boundaries(good.unionByName(gapped))
