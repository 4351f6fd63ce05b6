"""Reference SQL (DuckDB) for the boundary measures, used by the tests."""

LAYER_EXTENT_SQL = """
SELECT layer, min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax,
  [{'x': min(x) - 0.5, 'y': min(y) - 0.5}, {'x': max(x) + 0.5, 'y': min(y) - 0.5},
   {'x': max(x) + 0.5, 'y': max(y) + 0.5}, {'x': min(x) - 0.5, 'y': max(y) + 0.5},
   {'x': min(x) - 0.5, 'y': min(y) - 0.5}] AS frame
FROM boundary_vertices GROUP BY layer
"""

# Edges of each ring in seq order, wrapping from the last vertex to the first.
_EDGES = """
WITH v AS (
  SELECT *, coalesce(lead(x) OVER w, first_value(x) OVER w) AS x2,
            coalesce(lead(y) OVER w, first_value(y) OVER w) AS y2
  FROM boundary_vertices
  WINDOW w AS (PARTITION BY feature_id, ring_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
rings AS (
  SELECT feature_id, ring_id, any_value(layer) AS layer, any_value(is_hole) AS is_hole,
         sum(x * y2 - x2 * y) / 2 AS signed_area,
         sum((x + x2) * (x * y2 - x2 * y)) / 6 AS mx, sum((y + y2) * (x * y2 - x2 * y)) / 6 AS my,
         count(*) AS vertex_count, min(seq) AS lo, max(seq) AS hi, count(DISTINCT seq) AS n_seq,
         arg_min(x, seq) AS fx, arg_min(y, seq) AS fy, arg_max(x, seq) AS lx, arg_max(y, seq) AS ly
  FROM v GROUP BY feature_id, ring_id
)
"""

BOUNDARY_RINGS_SQL = _EDGES + """
SELECT feature_id, ring_id, layer, is_hole, vertex_count,
  lo = 0 AND hi = vertex_count - 1 AND n_seq = vertex_count AS seq_ok,
  fx = lx AND fy = ly AS closed, abs(signed_area) AS ring_area,
  CASE WHEN signed_area > 0 THEN 'ccw' WHEN signed_area < 0 THEN 'cw' END AS direction
FROM rings
"""

AREA_CENTROIDS_SQL = _EDGES + """
SELECT feature_id, layer, sum(CASE WHEN is_hole THEN -1 ELSE 1 END * abs(signed_area)) AS area,
  sum(CASE WHEN is_hole THEN -1 ELSE 1 END * sign(signed_area) * mx)
    / sum(CASE WHEN is_hole THEN -1 ELSE 1 END * abs(signed_area)) AS x,
  sum(CASE WHEN is_hole THEN -1 ELSE 1 END * sign(signed_area) * my)
    / sum(CASE WHEN is_hole THEN -1 ELSE 1 END * abs(signed_area)) AS y
FROM rings GROUP BY feature_id, layer
"""

DISPUTED_AREAS_SQL = _EDGES + """,
areas AS (
  SELECT feature_id, sum(CASE WHEN is_hole THEN -1 ELSE 1 END * abs(signed_area)) AS area
  FROM rings WHERE layer = 'country' GROUP BY feature_id
)
SELECT f.feature_id, f.adm0_name, f.map_lab, f.iso3, a.area
FROM boundary_features f LEFT JOIN areas a USING (feature_id)
WHERE f.layer = 'country' AND f.disp_area = 'YES'
"""

TIDY_AREA_NAMES_SQL = """
SELECT feature_id, adm0_name, iso3, disp_area, coalesce(map_lab, 'Disputed area') AS map_lab,
  CASE coalesce(map_lab, 'Disputed area') WHEN 'United Provinces of Orrin' THEN 'UPO'
    WHEN 'Free State of Quillan' THEN 'FSQ' ELSE coalesce(map_lab, 'Disputed area') END AS location_label
FROM boundary_features WHERE layer = 'country'
"""
