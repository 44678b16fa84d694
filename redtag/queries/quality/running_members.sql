-- uses: live_members, live_headers
SELECT *
FROM live_members
WHERE action_cd <> 4
  AND mdo_plan_nm IN (SELECT h.mdo_plan_nm FROM live_headers h
                      WHERE h.status <> 'C' AND h.action_cd <> 4 AND h.end_dt >= $run_date)
