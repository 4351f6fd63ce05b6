"""Reference SQL for the market indicators and scores, as written for DuckDB.

Independent statements of what the scoring jobs compute, used by the tests to
check the Spark plans. They name the columns of the standard survey form, and
expect the survey registered as a view called ``vendor_interviews``.
"""

# Per-row flags, supplier answers and per-market share counts in long form
# (one row per market and indicator), rounded once with exact half-to-even tenths.
INDICATOR_CTES = """
WITH flags AS (
  SELECT country, survey_round, state, county, location,
    CASE WHEN accessibility_physical_curfew IS NULL OR accessibility_physical_checkpoints IS NULL
           OR accessibility_physical_flooding IS NULL OR accessibility_physical_long_distance IS NULL
           OR accessibility_physical_insecurity_route IS NULL OR accessibility_physical_prefer_not_answer IS NULL
         THEN NULL
         WHEN accessibility_physical_curfew = 1 OR accessibility_physical_checkpoints = 1
           OR accessibility_physical_flooding = 1 OR accessibility_physical_long_distance = 1
           OR accessibility_physical_insecurity_route = 1 OR accessibility_physical_prefer_not_answer = 1
         THEN 1 ELSE 0 END AS physical_barrier,
    accessibility_physical_hazardous_roads AS road_hazard,
    CASE WHEN accessibility_social_access IS NULL THEN NULL
         WHEN accessibility_social_access = 'yes' THEN 1 ELSE 0 END AS social_yes,
    CASE WHEN accessibility_safety_theft IS NULL OR accessibility_safety_violence IS NULL
           OR accessibility_safety_harassment IS NULL OR accessibility_safety_armed_presence IS NULL THEN NULL
         WHEN accessibility_safety_theft = 1 OR accessibility_safety_violence = 1
           OR accessibility_safety_harassment = 1 OR accessibility_safety_armed_presence = 1 THEN 1 ELSE 0 END
      AS safety_issue,
    CASE WHEN affordability_financial_no_credit IS NULL OR affordability_financial_high_fees IS NULL
           OR affordability_financial_no_bank_access IS NULL OR affordability_financial_cash_shortage IS NULL THEN NULL
         WHEN affordability_financial_no_credit = 1 OR affordability_financial_high_fees = 1
           OR affordability_financial_no_bank_access = 1 OR affordability_financial_cash_shortage = 1 THEN 1 ELSE 0 END
      AS financial_barrier,
    CASE WHEN affordability_price_volatility IS NULL THEN NULL
         WHEN affordability_price_volatility = 'yes' THEN 1 ELSE 0 END AS price_volatile,
    CASE WHEN resilience_supply_chain_transport_cost IS NULL OR resilience_supply_chain_fuel_shortage IS NULL
           OR resilience_supply_chain_border_closure IS NULL OR resilience_supply_chain_supplier_shortage IS NULL THEN NULL
         WHEN resilience_supply_chain_transport_cost = 1 OR resilience_supply_chain_fuel_shortage = 1
           OR resilience_supply_chain_border_closure = 1 OR resilience_supply_chain_supplier_shortage = 1 THEN 1 ELSE 0 END
      AS supply_difficulty,
    accessibility_physical_hazardous_buildings AS building_hazard,
    CASE WHEN infrastructure_storage IS NULL THEN NULL
         WHEN infrastructure_storage IN ('no_store_facility_outside', 'no_store_at_home', 'other', 'prefer_not_answer')
         THEN 1 ELSE 0 END AS no_market_storage,
    CASE WHEN modalities_which_mobile_money IS NULL OR modalities_which_bank_transfer IS NULL
           OR modalities_which_voucher IS NULL OR modalities_which_credit IS NULL THEN NULL
         WHEN modalities_which_mobile_money = 1 OR modalities_which_bank_transfer = 1
           OR modalities_which_voucher = 1 OR modalities_which_credit = 1 THEN 1 ELSE 0 END AS non_cash_payment,
    CASE WHEN food_supplier_local_single IS NULL THEN NULL
         WHEN food_supplier_local_single = 'yes' THEN 1 ELSE 0 END AS food_supplier_local_single,
    CASE WHEN food_supplier_imported_single IS NULL THEN NULL
         WHEN food_supplier_imported_single = 'yes' THEN 1 ELSE 0 END AS food_supplier_imported_single,
    CASE WHEN nfi_supplier_single IS NULL THEN NULL
         WHEN nfi_supplier_single = 'yes' THEN 1 ELSE 0 END AS nfi_supplier_single
  FROM vendor_interviews
),
counts AS (
  SELECT country, survey_round, state, county, location, ind, count(*) AS n, count(flag) AS a,
         count(*) FILTER (WHERE flag = 1) AS k
  FROM flags
  UNPIVOT INCLUDE NULLS (flag FOR ind IN (
    physical_barrier, road_hazard, social_yes, safety_issue, financial_barrier, price_volatile,
    supply_difficulty, building_hazard, no_market_storage, non_cash_payment,
    food_supplier_local_single, food_supplier_imported_single, nfi_supplier_single))
  GROUP BY ALL
),
shares AS (
  SELECT *,
    CASE WHEN d = 0 THEN NULL
         ELSE ((1000 * k) // d + CASE WHEN 2 * ((1000 * k) % d) > d
                                        OR (2 * ((1000 * k) % d) = d AND ((1000 * k) // d) % 2 = 1)
                                      THEN 1 ELSE 0 END) / 10.0 END AS p
  FROM (SELECT *, CASE WHEN ind LIKE '%_single' THEN a ELSE n END AS d FROM counts)
),
wide AS (
  SELECT country, survey_round, state, county, location,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'physical_barrier') AS physical_access,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'road_hazard') AS physical_roads_access,
    max(CASE WHEN a < n THEN NULL WHEN k > 0 THEN 0.0 ELSE 2.0 END) FILTER (WHERE ind = 'social_yes')
      AS social_access_score,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'safety_issue') AS safety_access,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'financial_barrier') AS afford_finance,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'price_volatile') AS afford_price_vol,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'supply_difficulty') AS resil_supply,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'building_hazard') AS infra_facilities,
    max(CASE WHEN a = n THEN p END) FILTER (WHERE ind = 'no_market_storage') AS infra_storage,
    max(p) FILTER (WHERE ind = 'non_cash_payment') AS infra_payment,
    max(p) FILTER (WHERE ind = 'food_supplier_local_single') AS p_local,
    max(p) FILTER (WHERE ind = 'food_supplier_imported_single') AS p_imported,
    max(p) FILTER (WHERE ind = 'nfi_supplier_single') AS p_nfi
  FROM shares GROUP BY ALL
),
share_scores AS (
  SELECT *,
    CASE WHEN physical_access < 5 THEN 8.0 WHEN physical_access < 10 THEN 6.0 WHEN physical_access < 25 THEN 4.0
         WHEN physical_access < 50 THEN 2.0 WHEN physical_access IS NOT NULL THEN 0.0 END AS physical_access_score,
    CASE WHEN physical_roads_access < 5 THEN 4.0 WHEN physical_roads_access < 10 THEN 3.0
         WHEN physical_roads_access < 25 THEN 2.0 WHEN physical_roads_access < 50 THEN 1.0
         WHEN physical_roads_access IS NOT NULL THEN 0.0 END AS physical_roads_access_score,
    CASE WHEN safety_access < 5 THEN 3.0 WHEN safety_access < 10 THEN 2.0 WHEN safety_access < 20 THEN 1.0
         WHEN safety_access IS NOT NULL THEN 0.0 END AS safety_access_score,
    CASE WHEN afford_finance < 10 THEN 9.0 WHEN afford_finance < 25 THEN 6.0 WHEN afford_finance < 50 THEN 3.0
         WHEN afford_finance IS NOT NULL THEN 0.0 END AS afford_finance_score,
    CASE WHEN afford_price_vol < 10 THEN 6.0 WHEN afford_price_vol < 25 THEN 4.0 WHEN afford_price_vol < 50 THEN 2.0
         WHEN afford_price_vol IS NOT NULL THEN 0.0 END AS afford_price_vol_score,
    CASE WHEN resil_supply < 5 THEN 12.0 WHEN resil_supply < 10 THEN 9.0 WHEN resil_supply < 25 THEN 6.0
         WHEN resil_supply < 50 THEN 3.0 WHEN resil_supply IS NOT NULL THEN 0.0 END AS resil_supply_score,
    CASE WHEN infra_facilities < 5 THEN 4.0 WHEN infra_facilities < 10 THEN 3.0 WHEN infra_facilities < 25 THEN 2.0
         WHEN infra_facilities < 50 THEN 1.0 WHEN infra_facilities IS NOT NULL THEN 0.0 END AS infra_facilities_score,
    CASE WHEN infra_storage < 10 THEN 3.0 WHEN infra_storage < 25 THEN 2.0 WHEN infra_storage < 50 THEN 1.0
         WHEN infra_storage IS NOT NULL THEN 0.0 END AS infra_storage_score,
    CASE WHEN infra_payment > 75 THEN 3.0 WHEN infra_payment > 50 THEN 2.0 WHEN infra_payment > 25 THEN 1.0
         ELSE 0.0 END AS infra_payment_score,
    CASE WHEN p_local > 75 THEN 0.0 WHEN p_local > 50 THEN 1.0 WHEN p_local > 25 THEN 2.0
         WHEN p_local IS NOT NULL THEN 3.0 END AS food_supplier_local_single,
    CASE WHEN p_imported > 75 THEN 0.0 WHEN p_imported > 50 THEN 1.0 WHEN p_imported > 25 THEN 2.0
         WHEN p_imported IS NOT NULL THEN 3.0 END AS food_supplier_imported_single,
    CASE WHEN p_nfi > 75 THEN 0.0 WHEN p_nfi > 50 THEN 1.0 WHEN p_nfi > 25 THEN 2.0
         WHEN p_nfi IS NOT NULL THEN 3.0 END AS nfi_supplier_single
  FROM wide
),
avail_long AS (
  SELECT country, survey_round, state, county, location,
         regexp_replace(col, '_available$', '') AS item, answer
  FROM vendor_interviews
  UNPIVOT INCLUDE NULLS (answer FOR col IN (
    sorghum_available, maize_grain_available, rice_available, wheat_flour_available, beans_available,
    cooking_oil_available, brown_sugar_available, sugar_available, salt_available, soap_available,
    jerrycan_available, charcoal_available, firewood_available))
),
avail_counts AS (
  SELECT country, survey_round, state, county, location, item, answer, count(*) AS c
  FROM avail_long GROUP BY ALL
),
avail_modes AS (
  SELECT country, survey_round, state, county, location, item,
         first(answer ORDER BY c DESC, answer ASC) FILTER (WHERE answer IS NOT NULL) AS modal_answer,
         coalesce(sum(c) FILTER (WHERE answer IS NOT NULL), 0) AS n_answers
  FROM avail_counts GROUP BY ALL
),
avail_points AS (
  SELECT *, CASE modal_answer WHEN 'available' THEN 3.0 WHEN 'limited' THEN 2.0 WHEN 'unavailable' THEN 0.0 END
         AS points
  FROM avail_modes
),
availability AS (
  SELECT country, survey_round, state, county, location, coalesce(sum(points), 0.0) AS availability_score
  FROM avail_points GROUP BY ALL
),
price_long AS (
  SELECT country, survey_round, state, county, location,
         regexp_replace(col, '_price_unit_ssp$', '') AS item, CAST(price AS DOUBLE) AS price
  FROM vendor_interviews
  UNPIVOT INCLUDE NULLS (price FOR col IN (
    sorghum_price_unit_ssp, maize_grain_price_unit_ssp, rice_price_unit_ssp, wheat_flour_price_unit_ssp,
    beans_price_unit_ssp, cooking_oil_price_unit_ssp, brown_sugar_price_unit_ssp, sugar_price_unit_ssp,
    salt_price_unit_ssp, soap_price_unit_ssp, jerrycan_price_unit_ssp, charcoal_price_unit_ssp))
),
national AS (
  SELECT country, survey_round, item, median(price) AS national_median, count(price) AS n_prices
  FROM price_long GROUP BY ALL
),
market_prices AS (
  SELECT country, survey_round, state, county, location, item, median(price) AS market_median,
         count(price) AS n_prices
  FROM price_long GROUP BY ALL
),
price_points AS (
  SELECT m.country, m.survey_round, m.state, m.county, m.location, m.item, m.market_median,
         n.national_median,
         CASE WHEN m.market_median > n.national_median * 1.5 THEN -2.0
              WHEN m.market_median > n.national_median * 1.25 THEN -1.5
              WHEN m.market_median > n.national_median * 1.1 THEN -1.0
              WHEN m.market_median > n.national_median * 0.9 THEN 0.0
              WHEN m.market_median > n.national_median * 0.75 THEN 1.0
              WHEN m.market_median > n.national_median * 0.5 THEN 1.5
              WHEN m.market_median IS NOT NULL AND n.national_median IS NOT NULL THEN 2.0 END AS price_points
  FROM market_prices m JOIN national n
    ON m.country = n.country AND m.survey_round = n.survey_round AND m.item = n.item
),
affordability AS (
  SELECT country, survey_round, state, county, location, coalesce(sum(price_points), 0.0) AS afford_price_sum,
         (coalesce(sum(price_points), 0.0) + 24.0) * 12.0 / 48.0 AS afford_price_score
  FROM price_points GROUP BY ALL
),
restock_long AS (
  SELECT country, survey_round, state, county, location, item,
         CASE WHEN stock - duration > 3 THEN 3.0 WHEN stock - duration > 0 THEN 2.0
              WHEN stock - duration = 0 THEN 1.0 WHEN stock - duration < 0 THEN 0.0 END AS points
  FROM (
    SELECT country, survey_round, state, county, location, 'sorghum' AS item,
           sorghum_stock_current AS stock, sorghum_restock_duration AS duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'maize_grain',
           maize_grain_stock_current, maize_grain_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'rice',
           rice_stock_current, rice_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'wheat_flour',
           wheat_flour_stock_current, wheat_flour_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'beans',
           beans_stock_current, beans_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'cooking_oil',
           cooking_oil_stock_current, cooking_oil_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'brown_sugar',
           brown_sugar_stock_current, brown_sugar_restock_duration FROM vendor_interviews
    UNION ALL SELECT country, survey_round, state, county, location, 'sugar',
           sugar_stock_current, sugar_restock_duration FROM vendor_interviews
  )
),
restock_items AS (
  SELECT country, survey_round, state, county, location, item, median(points) AS median_points,
         count(points) AS n_scored
  FROM restock_long GROUP BY ALL
),
restock AS (
  SELECT country, survey_round, state, county, location, coalesce(sum(median_points), 0.0) AS resil_restock_score
  FROM restock_items GROUP BY ALL
),
indicators AS (
  SELECT s.country, s.survey_round, s.state, s.county, s.location,
    s.physical_access, s.physical_access_score, s.physical_roads_access, s.physical_roads_access_score,
    s.social_access_score, s.safety_access, s.safety_access_score,
    av.availability_score, af.afford_price_sum, af.afford_price_score,
    s.afford_finance, s.afford_finance_score, s.afford_price_vol, s.afford_price_vol_score,
    r.resil_restock_score,
    s.food_supplier_local_single, s.food_supplier_imported_single, s.nfi_supplier_single,
    coalesce(s.food_supplier_local_single, 0) + coalesce(s.food_supplier_imported_single, 0)
      + coalesce(s.nfi_supplier_single, 0) AS resil_supply_diverse_score,
    s.resil_supply, s.resil_supply_score, s.infra_facilities, s.infra_facilities_score,
    s.infra_storage, s.infra_storage_score, s.infra_payment, s.infra_payment_score
  FROM share_scores s
  JOIN availability av ON s.country = av.country AND s.survey_round = av.survey_round
    AND s.state = av.state AND s.county = av.county AND s.location IS NOT DISTINCT FROM av.location
  JOIN affordability af ON s.country = af.country AND s.survey_round = af.survey_round
    AND s.state = af.state AND s.county = af.county AND s.location IS NOT DISTINCT FROM af.location
  JOIN restock r ON s.country = r.country AND s.survey_round = r.survey_round
    AND s.state = r.state AND s.county = r.county AND s.location IS NOT DISTINCT FROM r.location
),
scores AS (
  SELECT country, survey_round, state, county, location,
    (physical_access_score + physical_roads_access_score + social_access_score + safety_access_score)
      / 17.0 * 25.0 AS mfs_accessibility_pillar_score,
    availability_score / 36.0 * 30.0 AS mfs_availability_pillar_score,
    (afford_price_score + afford_finance_score + afford_price_vol_score) / 27.0 * 15.0
      AS mfs_affordability_pillar_score,
    (resil_restock_score + resil_supply_diverse_score + resil_supply_score) / 24.0 * 20.0
      AS mfs_resilience_pillar_score,
    (infra_facilities_score + infra_storage_score + infra_payment_score) / 10.0 * 10.0
      AS mfs_infrastructure_pillar_score,
    availability_score / 39.0 * 30.0 AS attainable_availability,
    (resil_restock_score + resil_supply_diverse_score + resil_supply_score) / 45.0 * 20.0 AS attainable_resilience
  FROM indicators
)
"""

MARKET_INDICATOR_TABLE_SQL = INDICATOR_CTES + "SELECT * FROM indicators"

SCORE_MARKETS_SQL = INDICATOR_CTES + """
SELECT country, survey_round, state, county, location,
  mfs_accessibility_pillar_score, mfs_availability_pillar_score, mfs_affordability_pillar_score,
  mfs_resilience_pillar_score, mfs_infrastructure_pillar_score,
  mfs_accessibility_pillar_score + mfs_availability_pillar_score + mfs_affordability_pillar_score
    + mfs_resilience_pillar_score + mfs_infrastructure_pillar_score AS mfs_score
FROM scores
"""

SCORE_MARKETS_ATTAINABLE_SQL = INDICATOR_CTES + """
SELECT country, survey_round, state, county, location,
  mfs_accessibility_pillar_score, attainable_availability AS mfs_availability_pillar_score,
  mfs_affordability_pillar_score, attainable_resilience AS mfs_resilience_pillar_score,
  mfs_infrastructure_pillar_score,
  mfs_accessibility_pillar_score + attainable_availability + mfs_affordability_pillar_score
    + attainable_resilience + mfs_infrastructure_pillar_score AS mfs_score
FROM scores
"""

_KEYS = "country, survey_round, state, county, location"

PHYSICAL_ACCESS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, physical_access, physical_access_score FROM indicators"
ROAD_ACCESS_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, physical_roads_access, physical_roads_access_score FROM indicators")
SOCIAL_ACCESS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, social_access_score FROM indicators"
SAFETY_ACCESS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, safety_access, safety_access_score FROM indicators"
ITEM_AVAILABILITY_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, availability_score FROM indicators"
PRICE_LEVEL_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, afford_price_sum, afford_price_score FROM indicators"
FINANCIAL_ACCESS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, afford_finance, afford_finance_score FROM indicators"
PRICE_VOLATILITY_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, afford_price_vol, afford_price_vol_score FROM indicators")
RESTOCK_RESILIENCE_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, resil_restock_score FROM indicators"
SUPPLIER_DIVERSITY_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, food_supplier_local_single, food_supplier_imported_single, nfi_supplier_single, "
    "resil_supply_diverse_score FROM indicators")
SUPPLY_CHAIN_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, resil_supply, resil_supply_score FROM indicators"
MARKET_FACILITIES_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, infra_facilities, infra_facilities_score FROM indicators")
STORAGE_ACCESS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, infra_storage, infra_storage_score FROM indicators"
PAYMENT_OPTIONS_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, infra_payment, infra_payment_score FROM indicators"

ACCESSIBILITY_PILLAR_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, mfs_accessibility_pillar_score FROM scores"
AVAILABILITY_PILLAR_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, mfs_availability_pillar_score FROM scores"
AFFORDABILITY_PILLAR_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, mfs_affordability_pillar_score FROM scores"
RESILIENCE_PILLAR_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, mfs_resilience_pillar_score FROM scores"
INFRASTRUCTURE_PILLAR_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, mfs_infrastructure_pillar_score FROM scores"

NATIONAL_MEDIAN_PRICES_SQL = INDICATOR_CTES + "SELECT country, survey_round, item, national_median, n_prices FROM national"
MARKET_MEDIAN_PRICES_SQL = INDICATOR_CTES + f"SELECT {_KEYS}, item, market_median, n_prices FROM market_prices"
MARKET_ITEM_PRICE_SCORES_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, item, market_median, national_median, price_points FROM price_points")
MARKET_ITEM_AVAILABILITY_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, item, modal_answer, n_answers, points FROM avail_points")
MARKET_ITEM_RESTOCK_SCORES_SQL = INDICATOR_CTES + (
    f"SELECT {_KEYS}, item, median_points, n_scored FROM restock_items")

# The same scores over the current upload of each interview only.
_CURRENT_ROWS = """WITH current_rows AS (
  SELECT * FROM vendor_interviews
  QUALIFY row_number() OVER (PARTITION BY interview_uuid ORDER BY submission_time DESC, submission_id DESC) = 1
),
flags AS"""
SCORE_MARKETS_DEDUPLICATED_SQL = (
    SCORE_MARKETS_SQL.replace("FROM vendor_interviews", "FROM current_rows").replace("WITH flags AS", _CURRENT_ROWS, 1)
)

EXPORT_SCORES_CSV_SQL = SCORE_MARKETS_SQL

VENDOR_INDICATOR_FLAGS_SQL = """
SELECT submission_id, country, survey_round, state, county, location,
  CAST(CASE WHEN accessibility_physical_curfew IS NULL OR accessibility_physical_checkpoints IS NULL
         OR accessibility_physical_flooding IS NULL OR accessibility_physical_long_distance IS NULL
         OR accessibility_physical_insecurity_route IS NULL OR accessibility_physical_prefer_not_answer IS NULL
       THEN NULL WHEN greatest(accessibility_physical_curfew, accessibility_physical_checkpoints,
         accessibility_physical_flooding, accessibility_physical_long_distance,
         accessibility_physical_insecurity_route, accessibility_physical_prefer_not_answer) = 1 THEN 1 ELSE 0 END
    AS INTEGER) AS physical_barrier,
  accessibility_physical_hazardous_roads AS road_hazard,
  CAST(accessibility_social_access = 'yes' AS INTEGER) AS social_yes,
  CAST(CASE WHEN accessibility_safety_theft IS NULL OR accessibility_safety_violence IS NULL
         OR accessibility_safety_harassment IS NULL OR accessibility_safety_armed_presence IS NULL THEN NULL
       WHEN greatest(accessibility_safety_theft, accessibility_safety_violence, accessibility_safety_harassment,
         accessibility_safety_armed_presence) = 1 THEN 1 ELSE 0 END AS INTEGER) AS safety_issue,
  CAST(CASE WHEN affordability_financial_no_credit IS NULL OR affordability_financial_high_fees IS NULL
         OR affordability_financial_no_bank_access IS NULL OR affordability_financial_cash_shortage IS NULL THEN NULL
       WHEN greatest(affordability_financial_no_credit, affordability_financial_high_fees,
         affordability_financial_no_bank_access, affordability_financial_cash_shortage) = 1 THEN 1 ELSE 0 END
    AS INTEGER) AS financial_barrier,
  CAST(affordability_price_volatility = 'yes' AS INTEGER) AS price_volatile,
  CAST(CASE WHEN resilience_supply_chain_transport_cost IS NULL OR resilience_supply_chain_fuel_shortage IS NULL
         OR resilience_supply_chain_border_closure IS NULL OR resilience_supply_chain_supplier_shortage IS NULL
       THEN NULL WHEN greatest(resilience_supply_chain_transport_cost, resilience_supply_chain_fuel_shortage,
         resilience_supply_chain_border_closure, resilience_supply_chain_supplier_shortage) = 1 THEN 1 ELSE 0 END
    AS INTEGER) AS supply_difficulty,
  accessibility_physical_hazardous_buildings AS building_hazard,
  CAST(infrastructure_storage IN ('no_store_facility_outside', 'no_store_at_home', 'other', 'prefer_not_answer')
    AS INTEGER) AS no_market_storage,
  CAST(CASE WHEN modalities_which_mobile_money IS NULL OR modalities_which_bank_transfer IS NULL
         OR modalities_which_voucher IS NULL OR modalities_which_credit IS NULL THEN NULL
       WHEN greatest(modalities_which_mobile_money, modalities_which_bank_transfer, modalities_which_voucher,
         modalities_which_credit) = 1 THEN 1 ELSE 0 END AS INTEGER) AS non_cash_payment
FROM vendor_interviews
"""
