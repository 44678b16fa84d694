-- uses: completed_headers, completed_members
SELECT mdo_plan_nm, end_dt, status, update_dt,
       (SELECT count(*) FROM completed_members m
        WHERE m.changed AND m.mdo_plan_nm = h.mdo_plan_nm) AS members_completed
FROM completed_headers h
WHERE NOT archived
