"""Planar geometry of boundary layers stored as vertex tables.

Boundaries arrive as one row per vertex: ``layer, feature_id, ring_id, is_hole,
seq, x, y``. Each ring is assembled into an ordered array of points (a ring's size
is set by the outline's detail, not by survey volume) and measured with Spark's
higher-order array functions: shoelace areas, area-weighted centroids and
Sutherland-Hodgman clipping against a rectangle. Coordinates are degrees treated
as a plane, which is adequate for placing labels; there is no antimeridian
handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POINT = "struct<x:double,y:double>"


@dataclass(frozen=True)
class Box:
    """A rectangle; its edges may be numbers or scalar Columns."""

    xmin: object
    ymin: object
    xmax: object
    ymax: object

    def padded(self, pad: float) -> "Box":
        return Box(self.xmin - pad, self.ymin - pad, self.xmax + pad, self.ymax + pad)


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Array algorithms read their input many times; binding it keeps Spark from
    re-evaluating (and, across chained steps, re-inlining) the producing expression.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def assemble_rings(vertices: DataFrame) -> DataFrame:
    """One row per ring: ``points`` in ``seq`` order, without the closing repeat of the first vertex."""
    rings = vertices.groupBy("layer", "feature_id", "ring_id").agg(
        F.first("is_hole").alias("is_hole"),
        F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("_v"),
    )
    pts = F.transform(F.col("_v"), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    first, last = F.element_at(pts, 1), F.element_at(pts, -1)
    closed = (F.size(pts) > 1) & (first["x"] == last["x"]) & (first["y"] == last["y"])
    open_ring = F.when(closed, F.slice(pts, 1, F.size(pts) - 1)).otherwise(pts)
    return rings.select("layer", "feature_id", "ring_id", "is_hole", open_ring.alias("points"))


def _next_points(pts: Column) -> Column:
    """The point that follows each point of an open ring."""
    return F.concat(F.slice(pts, 2, F.size(pts)), F.slice(pts, 1, 1))


def _edge_sums(points: Column) -> Column:
    """Shoelace sums over the edges of an open ring: struct(a2 = 2*signed area, cx6, cy6).

    Edges are measured from the ring's first point, which keeps the area of small
    shapes far from the origin exact enough.
    """
    init = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("cx6"), F.lit(0.0).alias("cy6"))

    def sums(pts):
        x0, y0 = F.element_at(pts, 1)["x"], F.element_at(pts, 1)["y"]
        edges = F.zip_with(pts, _next_points(pts), lambda p, q: F.struct(
            ((p["x"] - x0) * (q["y"] - y0) - (q["x"] - x0) * (p["y"] - y0)).alias("c"),
            (p["x"] + q["x"] + x0).alias("sx"),
            (p["y"] + q["y"] + y0).alias("sy"),
        ))
        total = F.aggregate(edges, init, lambda acc, e: F.struct(
            (acc["a2"] + e["c"]).alias("a2"),
            (acc["cx6"] + e["sx"] * e["c"]).alias("cx6"),
            (acc["cy6"] + e["sy"] * e["c"]).alias("cy6"),
        ))
        return F.when(F.size(pts) >= 3, total).otherwise(init)

    return let(points, sums)


def ring_measures(rings: DataFrame) -> DataFrame:
    """Adds ``signed_area`` and the first moments used for centroids to each ring."""
    sums = _edge_sums(F.col("points"))
    return rings.withColumn("_s", sums).select(
        "*",
        (F.col("_s.a2") / 2).alias("signed_area"),
        (F.col("_s.cx6") / 6).alias("mx"),
        (F.col("_s.cy6") / 6).alias("my"),
    ).drop("_s")


def feature_measures(rings: DataFrame) -> DataFrame:
    """Area (outer rings minus holes) and area-weighted centroid per feature.

    A ring's first moment divided by its signed area is its centroid whatever its
    direction, so weighting by the absolute area amounts to the moment times the
    area's sign; holes enter negatively.
    """
    measured = ring_measures(rings)
    sign = F.when(F.col("is_hole"), F.lit(-1.0)).otherwise(F.lit(1.0))
    area_sign = F.signum(F.col("signed_area"))
    return measured.groupBy("layer", "feature_id").agg(
        F.sum(sign * F.abs(F.col("signed_area"))).alias("area"),
        F.sum(sign * area_sign * F.col("mx")).alias("_mx"),
        F.sum(sign * area_sign * F.col("my")).alias("_my"),
    ).select(
        "layer", "feature_id", "area",
        F.when(F.col("area") != 0, F.col("_mx") / F.col("area")).alias("x"),
        F.when(F.col("area") != 0, F.col("_my") / F.col("area")).alias("y"),
    )


def area_centroids(vertices: DataFrame) -> DataFrame:
    """Planar area and area-weighted centroid of every feature."""
    return feature_measures(assemble_rings(vertices)).select("feature_id", "layer", "area", "x", "y")


def boundary_rings(vertices: DataFrame) -> DataFrame:
    """Per ring: vertex count, whether seq runs 0..n-1, closure, area and direction."""
    counted = vertices.groupBy("feature_id", "ring_id").agg(
        F.first("layer").alias("layer"),
        F.first("is_hole").alias("is_hole"),
        F.count(F.lit(1)).alias("vertex_count"),
        F.min("seq").alias("_lo"),
        F.max("seq").alias("_hi"),
        F.count_distinct("seq").alias("_distinct"),
        F.min_by(F.struct("x", "y"), "seq").alias("_first"),
        F.max_by(F.struct("x", "y"), "seq").alias("_last"),
        F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("_v"),
    )
    pts = F.transform(F.col("_v"), lambda v: F.struct(v["x"].alias("x"), v["y"].alias("y")))
    signed = F.col("_signed")
    return counted.withColumn("_signed", _edge_sums(pts)["a2"] / 2).select(
        "feature_id", "ring_id", "layer", "is_hole", "vertex_count",
        ((F.col("_lo") == 0) & (F.col("_hi") == F.col("vertex_count") - 1)
         & (F.col("_distinct") == F.col("vertex_count"))).alias("seq_ok"),
        ((F.col("_first.x") == F.col("_last.x")) & (F.col("_first.y") == F.col("_last.y"))).alias("closed"),
        F.abs(signed).alias("ring_area"),
        F.when(signed > 0, F.lit("ccw")).when(signed < 0, F.lit("cw")).alias("direction"),
    )


class InvalidBoundaryError(ValueError):
    """A boundary layer has rings that are not closed or have gaps in their sequence."""


def invalid_layers(vertices: DataFrame) -> DataFrame:
    """Layers holding at least one open ring or one ring with a sequence gap."""
    rings = boundary_rings(vertices)
    return rings.where(~F.col("closed") | ~F.col("seq_ok")).select("layer").distinct()


def check_boundaries(vertices: DataFrame) -> DataFrame:
    """Return ``vertices`` unchanged, or raise naming the layers with open or gapped rings.

    The list checked on the driver holds at most one row per layer.
    """
    bad = sorted(r["layer"] for r in invalid_layers(vertices).collect())
    if bad:
        raise InvalidBoundaryError(f"boundary layers with open rings or sequence gaps: {bad}")
    return vertices


def validated_vertices(vertices: DataFrame) -> DataFrame:
    """The vertices of the layers whose every ring is closed and gap-free; other layers are rejected."""
    return vertices.join(invalid_layers(vertices), "layer", "left_anti")


def layer_extent(vertices: DataFrame, pad: float = 0.5) -> DataFrame:
    """Bounding box of each layer and the closed rectangle around it widened by ``pad``."""
    box = vertices.groupBy("layer").agg(
        F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax")
    )
    lo_x, lo_y = F.col("xmin") - pad, F.col("ymin") - pad
    hi_x, hi_y = F.col("xmax") + pad, F.col("ymax") + pad

    def corner(x, y):
        return F.struct(x.alias("x"), y.alias("y"))

    frame = F.array(corner(lo_x, lo_y), corner(hi_x, lo_y), corner(hi_x, hi_y), corner(lo_x, hi_y), corner(lo_x, lo_y))
    return box.select("layer", "xmin", "ymin", "xmax", "ymax", frame.alias("frame"))


def _clip_edge(points: Column, inside, cross) -> Column:
    """One Sutherland-Hodgman pass: keep the part of an open ring on the inner side of one edge."""

    def clip(pts):
        prev = F.concat(F.slice(pts, -1, 1), F.slice(pts, 1, F.size(pts) - 1))

        def emit(cur, before):
            cur_in, prev_in = inside(cur), inside(before)
            hit = F.array(cross(before, cur))
            keep = F.array(cur)
            return (
                F.when(cur_in & ~prev_in, F.concat(hit, keep))
                .when(cur_in, keep)
                .when(prev_in, hit)
                .otherwise(F.array().cast(f"array<{POINT}>"))
            )

        return F.when(F.size(pts) > 0, F.flatten(F.zip_with(pts, prev, emit))).otherwise(pts)

    return let(points, clip)


def _crossing(edge: Column, across: str, along: str):
    """Where a segment meets the line ``across = edge``; an end that lies on the line is returned as it is."""

    def cross(p, q):
        t = (edge - p[across]) / (q[across] - p[across])
        met = F.when(p[across] == edge, p[along]).when(q[across] == edge, q[along])
        place = {across: edge, along: met.otherwise(p[along] + t * (q[along] - p[along]))}
        return F.struct(place["x"].alias("x"), place["y"].alias("y"))

    return cross


def clip_rings(rings: DataFrame, box: Box) -> DataFrame:
    """Clip every ring to a rectangle, one edge per projection (each pass reads the last one's array)."""
    xmin, ymin, xmax, ymax = _lit(box.xmin), _lit(box.ymin), _lit(box.xmax), _lit(box.ymax)
    passes = [
        (lambda p: p["x"] >= xmin, _crossing(xmin, "x", "y")),
        (lambda p: p["x"] <= xmax, _crossing(xmax, "x", "y")),
        (lambda p: p["y"] >= ymin, _crossing(ymin, "y", "x")),
        (lambda p: p["y"] <= ymax, _crossing(ymax, "y", "x")),
    ]
    out = rings
    for inside, cross in passes:
        out = out.withColumn("points", _clip_edge(F.col("points"), inside, cross))
    return out


def crop_rings(rings: DataFrame, box: Box) -> DataFrame:
    """Rings cut to the box; rings whose bounds miss the box are dropped before clipping."""
    xmin, ymin, xmax, ymax = _lit(box.xmin), _lit(box.ymin), _lit(box.xmax), _lit(box.ymax)
    xs = F.transform(F.col("points"), lambda p: p["x"])
    ys = F.transform(F.col("points"), lambda p: p["y"])
    overlaps = (F.array_max(xs) >= xmin) & (F.array_min(xs) <= xmax) & (F.array_max(ys) >= ymin) & (F.array_min(ys) <= ymax)
    return clip_rings(rings.where(overlaps), box)


def cropped_bounds(rings: DataFrame, box: Box) -> DataFrame:
    """Bounding box of each feature within a box; ``rings`` are cut to it by ``crop_rings``.

    Features that only touch the box have no row. Cutting a ring leaves connecting
    lines along the box's sides that bound nothing: there the ring runs forth and
    back. So a stretch of a side counts only if the directions of the edges on it,
    with outer rings taken one way round and holes the other, do not cancel out.
    Edges inside the box always count.
    """
    p, q = F.col("edge.p"), F.col("edge.q")
    sides = [("x", _lit(box.xmin)), ("x", _lit(box.xmax)), ("y", _lit(box.ymin)), ("y", _lit(box.ymax))]
    side = F.coalesce(*[
        F.when((p[axis] == at) & (q[axis] == at), F.struct(F.lit(axis).alias("axis"), at.alias("at"))) for axis, at in sides
    ])
    turns = F.when(F.col("is_hole"), -1).otherwise(1) * F.signum(F.col("signed_area")).cast("int")
    edges = (
        ring_measures(rings)
        .withColumn("edge", F.explode(let(F.col("points"), lambda pts: F.zip_with(
            pts, _next_points(pts), lambda a, b: F.struct(a.alias("p"), b.alias("q"))))))
        .where(p != q)
        .select("layer", "feature_id", "edge", side.alias("side"), turns.alias("turns"))
    )
    inner = edges.where("side is null").select("layer", "feature_id", F.explode(F.array(p, q)).alias("p")).select(
        "layer", "feature_id", "p.x", "p.y")

    def end(point, step):
        along = F.when(F.col("side.axis") == "x", point["y"]).otherwise(point["x"])
        return F.struct(along.alias("place"), step.alias("step"))

    in_order = Window.partitionBy("layer", "feature_id", "side").orderBy("place")
    stretches = (
        edges.where("side is not null")
        .select("layer", "feature_id", "side", F.explode(F.array(end(p, F.col("turns")), end(q, -F.col("turns")))).alias("end"))
        .groupBy("layer", "feature_id", "side", F.col("end.place").alias("place")).agg(F.sum("end.step").alias("step"))
        .withColumn("covered", F.sum("step").over(in_order))
        .withColumn("until", F.lead("place").over(in_order))
        .where("covered <> 0")
        .select("layer", "feature_id", "side", F.explode(F.array("place", "until")).alias("place"))
    )
    on_x = F.col("side.axis") == "x"
    outer = stretches.select(
        "layer", "feature_id",
        F.when(on_x, F.col("side.at")).otherwise(F.col("place")).alias("x"),
        F.when(on_x, F.col("place")).otherwise(F.col("side.at")).alias("y"),
    )
    return inner.union(outer).groupBy("layer", "feature_id").agg(
        F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax")
    )


def crop_to_extent(vertices: DataFrame, layer: str, box: Box) -> DataFrame:
    """Each feature of a layer intersected with a box: remaining area and its bounding box."""
    rings = crop_rings(assemble_rings(vertices.where(F.col("layer") == layer)), box)
    return (
        feature_measures(rings)
        .join(cropped_bounds(rings, box), ["layer", "feature_id"])
        .select("feature_id", "area", "xmin", "ymin", "xmax", "ymax")
    )


def disputed_areas(features: DataFrame, vertices: DataFrame) -> DataFrame:
    """Country-layer areas flagged as disputed, with their planar area."""
    disputed = filter_areas(features, disputed_only=True)
    areas = feature_measures(assemble_rings(vertices.where(F.col("layer") == "country")))
    return disputed.join(areas.select("feature_id", "area"), "feature_id", "left").select(
        "feature_id", "adm0_name", "map_lab", "iso3", "area"
    )


def filter_areas(features: DataFrame, disputed_only: bool = False, exclude_iso3: str | None = None) -> DataFrame:
    """Country-layer areas: only the disputed ones, or all but one country.

    A NULL ``disp_area`` is not disputed, and a NULL test drops the row, as a
    filter does.
    """
    areas = features.where(F.col("layer") == "country")
    if disputed_only:
        areas = areas.where(F.col("disp_area") == "YES")
    if exclude_iso3 is not None:
        areas = areas.where(F.col("iso3") != exclude_iso3)
    return areas


def tidy_area_names(features: DataFrame, default_label: str, aliases: dict[str, str]) -> DataFrame:
    """Country-layer features with a filled map label and a short location label."""
    country = features.where(F.col("layer") == "country")
    map_lab = F.coalesce(F.col("map_lab"), F.lit(default_label))
    short = None
    for name, alias in aliases.items():
        cond = map_lab == F.lit(name)
        short = F.when(cond, F.lit(alias)) if short is None else short.when(cond, F.lit(alias))
    location_label = short.otherwise(map_lab) if short is not None else map_lab
    return country.select(
        "feature_id", "adm0_name", "iso3", "disp_area", map_lab.alias("map_lab"), location_label.alias("location_label")
    )


def neighbour_country_labels(features: DataFrame, vertices: DataFrame, home_iso3: str, pad: float,
                             default_label: str, aliases: dict[str, str]) -> DataFrame:
    """Label points of the countries around a home country, cut to its padded state extent.

    The extent is a one-row aggregate attached to every country ring by a
    broadcast equi-join on a constant key; clipping then reads it from the row.
    """
    home_states = features.where((F.col("layer") == "state") & (F.col("iso3") == home_iso3)).select("feature_id")
    state_vertices = vertices.where(F.col("layer") == "state").join(home_states, "feature_id", "left_semi")
    extent = state_vertices.agg(
        (F.min("x") - pad).alias("_xmin"), (F.min("y") - pad).alias("_ymin"),
        (F.max("x") + pad).alias("_xmax"), (F.max("y") + pad).alias("_ymax"),
    ).withColumn("_extent", F.lit(0))
    rings = (
        assemble_rings(vertices.where(F.col("layer") == "country"))
        .withColumn("_extent", F.lit(0))
        .join(F.broadcast(extent), "_extent")
    )
    box = Box(F.col("_xmin"), F.col("_ymin"), F.col("_xmax"), F.col("_ymax"))
    cropped = crop_rings(rings, box)
    measured = feature_measures(cropped).join(cropped_bounds(cropped, box), ["layer", "feature_id"], "left_semi")
    named = tidy_area_names(features, default_label, aliases)
    home_label = named.where(F.col("iso3") == home_iso3).select(F.max("map_lab")).scalar()
    return (
        named.join(measured.select("feature_id", "x", "y"), "feature_id")
        .where(~F.col("map_lab").eqNullSafe(home_label))
        .select("feature_id", "adm0_name", "map_lab", "iso3", "disp_area", "x", "y", "location_label")
    )
