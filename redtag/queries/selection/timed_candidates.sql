-- uses: plan_candidates, active_parameters, recent_markdowns
SELECT DISTINCT c.*, r.rank, 7 * r.min_selling_week AS sell_days,
       7 * r.plan_duration_week AS dur_days, r.outdate,
       if(EXISTS (SELECT 1 FROM recent_markdowns m
                  WHERE m.style = c.style AND m.colour = c.colour
                    AND m.cluster_group_id = c.cluster_group_id), 'Y', 'N') AS pcms_mkdn
FROM plan_candidates c
JOIN active_parameters r
  ON c.season_code = coalesce(r.season_code, c.season_code)
 AND c.chain_id = coalesce(r.chain_id, c.chain_id)
 AND c.group_no = coalesce(r.group_no, c.group_no)
 AND c.dept = coalesce(r.dept, c.dept)
 AND c.class = coalesce(r.class, c.class)
 AND (r.mdo_uda IS NULL OR r.mdo_uda = coalesce(c.mdo_uda, 0))
 AND (r.mdo_value IS NULL OR r.mdo_value = coalesce(c.mdo_value, 0))
 AND c.cluster_group_id = coalesce(r.cluster_group_id, c.cluster_group_id)
