-- uses: plan_candidates, active_parameters
SELECT DISTINCT merch_type, season_code, chain_id, group_no, dept, class, mdo_uda, mdo_value
FROM plan_candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM active_parameters r
    WHERE c.season_code = coalesce(r.season_code, c.season_code)
      AND c.chain_id = coalesce(r.chain_id, c.chain_id)
      AND c.group_no = coalesce(r.group_no, c.group_no)
      AND c.dept = coalesce(r.dept, c.dept)
      AND c.class = coalesce(r.class, c.class)
      AND (r.mdo_uda IS NULL OR r.mdo_uda = coalesce(c.mdo_uda, 0))
      AND (r.mdo_value IS NULL OR r.mdo_value = coalesce(c.mdo_value, 0))
)
