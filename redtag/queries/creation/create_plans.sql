-- uses: new_plans, plan_policies, plan_periods, publish_members
WITH headers AS (
    SELECT DISTINCT left(n.mdo_plan_nm, 100) AS mdo_plan_nm,
           left(n.mdo_plan_desc, 100) AS mdo_plan_desc, n.merch_type, n.season_code, n.dept,
           n.class, n.group_no, n.mdo_uda, n.mdo_value, n.start_dt, n.end_dt, 1 AS action_cd,
           'N' AS status, 'RMS' AS source, $run_date AS update_dt,
           p.* EXCLUDE (mdo_plan_nm, rank)
               REPLACE (if(w.mdo_plan_nm IS NULL, p.allowed_markdn_periods,
                           w.allowed_markdn_periods) AS allowed_markdn_periods)
    FROM plan_policies p
    JOIN new_plans n ON n.mdo_plan_nm = p.mdo_plan_nm
    LEFT JOIN plan_periods w
      ON w.mdo_plan_nm = p.mdo_plan_nm
     AND w.force_markdn_week IS NOT DISTINCT FROM p.force_markdn_week
)
SELECT h.*,
       (SELECT count(*) FROM publish_members m WHERE m.mdo_plan_nm = h.mdo_plan_nm) AS member_cnt
FROM headers h
