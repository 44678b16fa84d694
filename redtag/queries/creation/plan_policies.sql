-- uses: new_plans, override_rules
SELECT DISTINCT c.mdo_plan_nm, r.rank, if(c.merch_type = 'FAB', 0, 1) AS sell_through_type,
       r.* EXCLUDE (setup_id, season_code, chain_id, group_no, dept, class, mdo_uda, mdo_value,
                    rank)
FROM new_plans c
JOIN override_rules r
  ON c.season_code = coalesce(r.season_code, c.season_code)
 AND c.chain_id = coalesce(r.chain_id, c.chain_id)
 AND c.group_no = coalesce(r.group_no, c.group_no)
 AND c.dept = coalesce(r.dept, c.dept)
 AND c.class = coalesce(r.class, c.class)
 AND (r.mdo_uda IS NULL OR r.mdo_uda = coalesce(c.mdo_uda, 0))
 AND (r.mdo_value IS NULL OR r.mdo_value = coalesce(c.mdo_value, 0))
QUALIFY r.rank = min(r.rank) OVER (PARTITION BY c.mdo_plan_nm)
