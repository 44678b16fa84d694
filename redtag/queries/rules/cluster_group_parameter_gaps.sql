-- uses: plan_candidates, timed_candidates
SELECT merch_type, season_code, chain_id, group_no, cluster_group_id, dept, class, mdo_uda,
       mdo_value
FROM plan_candidates
EXCEPT
SELECT merch_type, season_code, chain_id, group_no, cluster_group_id, dept, class, mdo_uda,
       mdo_value
FROM timed_candidates
