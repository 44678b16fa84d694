-- uses: live_headers, live_members
SELECT table_name, mdo_plan_nm, action_cd, if(old_status = 'N', 'S', old_status) AS status,
       count(*) AS row_cnt, count(*) FILTER (old_status = 'N') AS changed_cnt
FROM (SELECT 'plan_headers' AS table_name, mdo_plan_nm, action_cd, status AS old_status
      FROM live_headers
      UNION ALL
      SELECT 'plan_members', mdo_plan_nm, action_cd, status FROM live_members)
GROUP BY ALL
