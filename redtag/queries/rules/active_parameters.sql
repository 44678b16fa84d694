-- uses: labelled_weeks
WITH rules AS (
    SELECT r.*,
           (SELECT min(w.eow_date) FROM labelled_weeks w
            WHERE w.eow_date >= $run_date
              AND w.week_no = r.fiscal_week_outdate
              AND w.fiscal_month = r.fiscal_month_outdate) AS outdate
    FROM (SELECT parameter_rule.* FROM plan_setup WHERE parameter_rule IS NOT NULL) r
), upcoming AS (
    SELECT season_code, chain_id, group_no, cluster_group_id, dept, class, mdo_uda, mdo_value, rank,
           min(outdate) AS outdate
    FROM rules
    WHERE season_code <> 'SL' AND outdate > $run_date
    GROUP BY ALL
)
SELECT season_code, chain_id, group_no, cluster_group_id, dept, class, mdo_uda, mdo_value, rank,
       outdate, min_selling_week, plan_duration_week
FROM rules
WHERE season_code = 'SL'
UNION
SELECT u.*, r.min_selling_week, r.plan_duration_week
FROM upcoming u
JOIN rules r
  ON r.season_code = u.season_code
 AND coalesce(r.chain_id, 0) = coalesce(u.chain_id, 0)
 AND coalesce(r.group_no, 0) = coalesce(u.group_no, 0)
 AND coalesce(r.cluster_group_id, 0) = coalesce(u.cluster_group_id, 0)
 AND coalesce(r.dept, 0) = coalesce(u.dept, 0)
 AND coalesce(r.class, 0) = coalesce(u.class, 0)
 AND coalesce(r.mdo_uda, 0) = coalesce(u.mdo_uda, 0)
 AND coalesce(r.mdo_value, 0) = coalesce(u.mdo_value, 0)
