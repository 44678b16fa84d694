-- uses: live_headers, live_members, week_approvals
WITH running AS (
    SELECT mdo_plan_nm, allowed_markdn_periods AS stored, force_markdn_week AS forced,
           (SELECT string_agg(if(w.approved, '1', '0'), '' ORDER BY w.bow_date)
            FROM week_approvals w
            WHERE w.group_no = h.group_no AND w.bow_date <= h.end_dt
              AND w.eow_date >= h.start_dt) AS base
    FROM live_headers h
    WHERE force_markdn_week IS NOT NULL AND end_dt > $run_date
      AND action_cd <> 4 AND status IN ('N', 'S')
), changed AS (
    SELECT mdo_plan_nm, max(fresh) AS allowed_markdn_periods
    FROM (SELECT *, if(forced BETWEEN 1 AND length(base),
                       left(base, forced - 1) || '2' || substr(base, forced + 1), base) AS fresh
          FROM running)
    WHERE fresh <> stored
    GROUP BY mdo_plan_nm
)
SELECT c.*,
       (SELECT count(*) FROM live_headers h WHERE h.mdo_plan_nm = c.mdo_plan_nm) AS headers_updated,
       (SELECT count(*) FROM live_members m
        WHERE m.mdo_plan_nm = c.mdo_plan_nm AND m.action_cd <> 4
          AND m.status IN ('N', 'S')) AS members_updated
FROM changed c
