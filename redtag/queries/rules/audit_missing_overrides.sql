-- uses: plan_candidates, candidate_overrides
SELECT merch_type, season_code, chain_id, group_no, dept, class, mdo_uda, mdo_value
FROM plan_candidates
EXCEPT
SELECT merch_type, season_code, chain_id, group_no, dept, class, mdo_uda, mdo_value
FROM candidate_overrides
