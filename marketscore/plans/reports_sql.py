"""Reference SQL (DuckDB) for the reports built on market scores, used by the tests."""

from marketscore.plans.scoring_sql import INDICATOR_CTES

_SCORES = INDICATOR_CTES + """,
mfs AS (
  SELECT country, survey_round, state, county, location,
    mfs_accessibility_pillar_score + mfs_availability_pillar_score + mfs_affordability_pillar_score
      + mfs_resilience_pillar_score + mfs_infrastructure_pillar_score AS mfs_score
  FROM scores
)
"""

COUNTRY_ROUND_SUMMARY_SQL = _SCORES + """
SELECT country, survey_round, count(*) AS n_markets, count(mfs_score) AS n_scored, avg(mfs_score) AS mean_score,
       min(mfs_score) AS min_score, max(mfs_score) AS max_score,
       count(*) FILTER (WHERE mfs_score > 100) AS n_above_100
FROM mfs GROUP BY ALL
"""

SCORE_CHANGE_BETWEEN_ROUNDS_SQL = _SCORES + """
SELECT c.country, c.survey_round, c.state, c.county, c.location,
       strftime(CAST(c.survey_round || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AS previous_round,
       c.mfs_score, p.mfs_score AS previous_score, c.mfs_score - p.mfs_score AS change
FROM mfs c JOIN mfs p
  ON p.country = c.country AND p.state = c.state AND p.county = c.county
  AND p.location IS NOT DISTINCT FROM c.location
  AND p.survey_round = strftime(CAST(c.survey_round || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""

LOWEST_SCORING_MARKETS_SQL = _SCORES + """
SELECT country, survey_round, state, county, location, mfs_score,
       CAST(row_number() OVER (PARTITION BY country, survey_round
            ORDER BY mfs_score, state, county, location NULLS LAST) AS INTEGER) AS rank
FROM mfs WHERE mfs_score IS NOT NULL
QUALIFY rank <= 5
"""

PUBLISH_SCORES_ARCHIVE_SQL = INDICATOR_CTES + """,
new AS (
  SELECT country, survey_round, state, county, location,
    mfs_accessibility_pillar_score, mfs_availability_pillar_score, mfs_affordability_pillar_score,
    mfs_resilience_pillar_score, mfs_infrastructure_pillar_score,
    mfs_accessibility_pillar_score + mfs_availability_pillar_score + mfs_affordability_pillar_score
      + mfs_resilience_pillar_score + mfs_infrastructure_pillar_score AS mfs_score
  FROM scores
)
SELECT * FROM (SELECT DISTINCT * FROM published_scores) o
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.country IS NOT DISTINCT FROM o.country
  AND n.survey_round IS NOT DISTINCT FROM o.survey_round AND n.state IS NOT DISTINCT FROM o.state
  AND n.county IS NOT DISTINCT FROM o.county AND n.location IS NOT DISTINCT FROM o.location)
UNION ALL SELECT * FROM new
"""
