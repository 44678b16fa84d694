-- uses: new_plans, plan_policies, week_approvals
SELECT DISTINCT mdo_plan_nm, pcms_mkdn, force_markdn_week,
       CASE WHEN force_markdn_week IS NULL THEN left('00', length(base)) || substr(base, 3)
            WHEN force_markdn_week BETWEEN 1 AND length(base)
                THEN left(base, force_markdn_week - 1) || '2' || substr(base, force_markdn_week + 1)
            ELSE base
       END AS allowed_markdn_periods
FROM (
    SELECT p.*, force_markdn_week,
           (SELECT string_agg(if(w.approved, '1', '0'), '' ORDER BY w.bow_date)
            FROM week_approvals w
            WHERE w.group_no = p.group_no AND w.bow_date <= p.end_dt
              AND w.eow_date >= p.start_dt) AS base
    FROM new_plans p JOIN plan_policies USING (mdo_plan_nm)
    WHERE force_markdn_week IS NOT NULL OR pcms_mkdn = 'Y'
)
