"""Reference SQL (DuckDB) for the map tables, used by the tests."""

MARKET_POINTS_SQL = """
SELECT country, state, county, location, x, y, 4326 AS srid
FROM market_locations WHERE x IS NOT NULL AND y IS NOT NULL
"""

# First ' Town' removed, then the first '_' turned into a space.
_CLEAN = "regexp_replace(regexp_replace({0}, ' Town', ''), '_', ' ')"

CLEAN_MARKET_LABELS_SQL = f"""
SELECT country, state, county, location, {_CLEAN.format('location')} AS label, label AS source_label
FROM market_locations
"""

_FORMAT = ("regexp_replace(CAST(round_even(CAST(CAST({0} AS VARCHAR) AS DECIMAL(38, 18)), 1) AS VARCHAR), "
           "'\\.0$', '')")

OVERALL_SCORE_MAP_LAYER_SQL = f"""
SELECT s.country, s.survey_round, s.state, s.county, s.location, l.x, l.y, s.mfs_score,
  CASE WHEN l.country IS NOT NULL THEN {_CLEAN.format('s.location')} END AS label,
  coalesce(CASE WHEN l.country IS NOT NULL THEN {_CLEAN.format('s.location')} END, 'NA') || chr(10)
    || coalesce({_FORMAT.format('s.mfs_score')}, 'NA') AS lab_mfs,
  CASE WHEN s.mfs_score BETWEEN 0 AND 100 THEN s.mfs_score / 100 END AS scale_position,
  NOT (s.mfs_score BETWEEN 0 AND 100) AS out_of_range,
  CASE WHEN s.mfs_score IS NULL THEN '#505050' ELSE '#FFFFFF' END AS outline
FROM published_scores s LEFT JOIN market_locations l
  ON l.country = s.country AND l.state = s.state AND l.county = s.county AND l.location = s.location
"""
