-- uses: plan_candidates
SELECT DISTINCT merch_type, season_code, chain_id, group_no, dept, class, mdo_uda, mdo_value,
       cluster_group_id
FROM plan_candidates
