-- uses: candidate_members
SELECT DISTINCT mdo_plan_nm, mdo_plan_desc, merch_type, season_code, chain_id, group_no, dept,
       class, mdo_uda, mdo_value, pcms_mkdn, start_dt, end_dt
FROM candidate_members
WHERE mdo_plan_nm IS NOT NULL
