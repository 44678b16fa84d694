-- uses: plan_candidates
SELECT style, colour, cluster_group_id, mdo_uda, mdo_value,
       if(mdo_uda IS NULL, first_received, min(first_received) OVER plan_group) AS first_received,
       if(mdo_uda IS NULL, last_received, min(last_received) OVER plan_group) AS last_received
FROM plan_candidates
WINDOW plan_group AS (PARTITION BY merch_type, season_code, dept, mdo_uda, mdo_value)
