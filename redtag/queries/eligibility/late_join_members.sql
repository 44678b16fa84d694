-- uses: find_eligible
SELECT mdo_plan_nm, geo_id, prod_id, style, colour, store, 1 AS action_cd, 'N' AS status,
       cluster_group_id
FROM find_eligible
WHERE mdo_plan_nm IS NOT NULL
