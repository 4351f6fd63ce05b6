"""Reference SQL (DuckDB) for the survey diagnostics, used by the tests."""

MARKET_SAMPLE_SIZES_SQL = """
SELECT country, survey_round, state, county, location,
       count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions,
       count(DISTINCT interview_uuid) AS n_interviews,
       min(collection_date) AS first_collection_date, max(collection_date) AS last_collection_date
FROM vendor_interviews
GROUP BY ALL
"""

LATEST_INTERVIEW_VERSIONS_SQL = """
SELECT interview_uuid, submission_id, submission_time, country, survey_round, state, county, location
FROM vendor_interviews
QUALIFY row_number() OVER (PARTITION BY interview_uuid ORDER BY submission_time DESC, submission_id DESC) = 1
"""

ANSWER_CODE_AUDIT_SQL = """
WITH answers AS (
  SELECT column_name, value FROM vendor_interviews
  UNPIVOT (value FOR column_name IN (
    accessibility_social_access, affordability_price_volatility, food_supplier_local_single,
    food_supplier_imported_single, nfi_supplier_single, infrastructure_storage,
    sorghum_available, maize_grain_available, rice_available, wheat_flour_available, beans_available,
    cooking_oil_available, brown_sugar_available, sugar_available, salt_available, soap_available,
    jerrycan_available, charcoal_available, firewood_available))
)
SELECT column_name, value, count(*) AS n_rows
FROM answers
WHERE CASE
  WHEN column_name = 'infrastructure_storage' THEN value NOT IN
    ('own_facility', 'market_storage', 'no_store_facility_outside', 'no_store_at_home', 'other', 'prefer_not_answer')
  WHEN column_name LIKE '%_available' THEN value NOT IN ('available', 'limited', 'unavailable', 'dont_know')
  ELSE value NOT IN ('yes', 'no', 'dont_know', 'prefer_not_answer') END
GROUP BY ALL
"""

PUBLISHED_SCORE_CHECK_SQL = """
WITH rows AS (SELECT DISTINCT * FROM published_scores),
totals AS (
  SELECT country, survey_round, state, county, location, 'total_mismatch' AS "check",
         CAST(NULL AS VARCHAR) AS pillar, mfs_score AS value
  FROM rows
  WHERE CASE WHEN mfs_accessibility_pillar_score IS NULL OR mfs_availability_pillar_score IS NULL
               OR mfs_affordability_pillar_score IS NULL OR mfs_resilience_pillar_score IS NULL
               OR mfs_infrastructure_pillar_score IS NULL
             THEN mfs_score IS NOT NULL
             ELSE mfs_score IS NULL OR abs(mfs_score - (mfs_accessibility_pillar_score + mfs_availability_pillar_score
                  + mfs_affordability_pillar_score + mfs_resilience_pillar_score
                  + mfs_infrastructure_pillar_score)) > 1e-9 END
),
pillars AS (
  SELECT country, survey_round, state, county, location, pillar, value FROM rows
  UNPIVOT (value FOR pillar IN (mfs_accessibility_pillar_score, mfs_availability_pillar_score,
    mfs_affordability_pillar_score, mfs_resilience_pillar_score, mfs_infrastructure_pillar_score))
)
SELECT * FROM totals
UNION ALL
SELECT country, survey_round, state, county, location, 'pillar_out_of_range', split_part(pillar, '_', 2), value
FROM pillars
WHERE value < 0 OR value > CASE pillar WHEN 'mfs_accessibility_pillar_score' THEN 25
  WHEN 'mfs_availability_pillar_score' THEN 30 WHEN 'mfs_affordability_pillar_score' THEN 15
  WHEN 'mfs_resilience_pillar_score' THEN 20 ELSE 10 END
"""

UNLOCATED_MARKETS_SQL = """
WITH surveyed AS (
  SELECT country, state, county, location, count(*) AS n_rows, count(DISTINCT survey_round) AS n_rounds
  FROM vendor_interviews GROUP BY ALL
),
located AS (
  SELECT DISTINCT country, state, county, location FROM market_locations WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT s.country, s.state, s.county, s.location, 'not_located' AS status, s.n_rows, s.n_rounds
FROM surveyed s
WHERE NOT EXISTS (SELECT 1 FROM located l WHERE l.country = s.country AND l.state = s.state
                  AND l.county = s.county AND l.location = s.location)
UNION ALL
SELECT DISTINCT l.country, l.state, l.county, l.location, 'not_surveyed', 0, 0
FROM market_locations l
WHERE NOT EXISTS (SELECT 1 FROM surveyed s WHERE l.country = s.country AND l.state = s.state
                  AND l.county = s.county AND l.location = s.location)
"""

NULL_SCORE_DIAGNOSIS_SQL = """
WITH t AS (
  SELECT country, survey_round, state, county, location,
    (accessibility_physical_curfew IS NULL OR accessibility_physical_checkpoints IS NULL
      OR accessibility_physical_flooding IS NULL OR accessibility_physical_long_distance IS NULL
      OR accessibility_physical_insecurity_route IS NULL OR accessibility_physical_prefer_not_answer IS NULL) AS n1,
    accessibility_physical_hazardous_roads IS NULL AS n2,
    accessibility_social_access IS NULL AS n3,
    (accessibility_safety_theft IS NULL OR accessibility_safety_violence IS NULL
      OR accessibility_safety_harassment IS NULL OR accessibility_safety_armed_presence IS NULL) AS n4,
    (affordability_financial_no_credit IS NULL OR affordability_financial_high_fees IS NULL
      OR affordability_financial_no_bank_access IS NULL OR affordability_financial_cash_shortage IS NULL) AS n5,
    affordability_price_volatility IS NULL AS n6,
    (resilience_supply_chain_transport_cost IS NULL OR resilience_supply_chain_fuel_shortage IS NULL
      OR resilience_supply_chain_border_closure IS NULL OR resilience_supply_chain_supplier_shortage IS NULL) AS n7,
    accessibility_physical_hazardous_buildings IS NULL AS n8,
    infrastructure_storage IS NULL AS n9
  FROM vendor_interviews
),
g AS (
  SELECT country, survey_round, state, county, location,
    count(*) FILTER (WHERE n1) AS c1, count(*) FILTER (WHERE n2) AS c2, count(*) FILTER (WHERE n3) AS c3,
    count(*) FILTER (WHERE n4) AS c4, count(*) FILTER (WHERE n5) AS c5, count(*) FILTER (WHERE n6) AS c6,
    count(*) FILTER (WHERE n7) AS c7, count(*) FILTER (WHERE n8) AS c8, count(*) FILTER (WHERE n9) AS c9,
    count(*) FILTER (WHERE n1 OR n2 OR n3 OR n4 OR n5 OR n6 OR n7 OR n8 OR n9) AS n_null_answer_rows
  FROM t GROUP BY ALL
)
SELECT country, survey_round, state, county, location,
  list_sort(list_filter([
    CASE WHEN c1 > 0 THEN 'physical_access_score' END, CASE WHEN c2 > 0 THEN 'physical_roads_access_score' END,
    CASE WHEN c3 > 0 THEN 'social_access_score' END, CASE WHEN c4 > 0 THEN 'safety_access_score' END,
    CASE WHEN c5 > 0 THEN 'afford_finance_score' END, CASE WHEN c6 > 0 THEN 'afford_price_vol_score' END,
    CASE WHEN c7 > 0 THEN 'resil_supply_score' END, CASE WHEN c8 > 0 THEN 'infra_facilities_score' END,
    CASE WHEN c9 > 0 THEN 'infra_storage_score' END], lambda x: x IS NOT NULL)) AS null_indicators,
  n_null_answer_rows
FROM g WHERE n_null_answer_rows > 0
"""

ENUMERATOR_ANSWER_PATTERNS_SQL = """
WITH answers AS (
  SELECT enumerator_code, country, survey_round, submission_id, value FROM vendor_interviews
  UNPIVOT INCLUDE NULLS (value FOR q IN (
    accessibility_social_access, affordability_price_volatility, food_supplier_local_single,
    food_supplier_imported_single, nfi_supplier_single, infrastructure_storage,
    sorghum_available, maize_grain_available, rice_available, wheat_flour_available, beans_available,
    cooking_oil_available, brown_sugar_available, sugar_available, salt_available, soap_available,
    jerrycan_available, charcoal_available, firewood_available))
),
counts AS (
  SELECT enumerator_code, country, survey_round, count(value) AS n_answers,
         count(*) FILTER (WHERE value = 'dont_know') AS n_dont_know,
         count(*) FILTER (WHERE value = 'prefer_not_answer') AS n_prefer_not_answer
  FROM answers GROUP BY ALL
),
rows AS (SELECT enumerator_code, country, survey_round, count(*) AS n_rows FROM vendor_interviews GROUP BY ALL)
SELECT r.enumerator_code, r.country, r.survey_round, r.n_rows, c.n_answers, c.n_dont_know, c.n_prefer_not_answer,
       CASE WHEN c.n_answers > 0 THEN (c.n_dont_know + c.n_prefer_not_answer) / c.n_answers END AS non_answer_share
FROM rows r JOIN counts c USING (enumerator_code, country, survey_round)
"""
