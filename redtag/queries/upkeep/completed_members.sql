-- uses: completed_headers
SELECT * REPLACE (if(changed, 'C', status) AS status)
FROM (
    SELECT *,
           NOT archived AND status <> 'C' AND mdo_plan_nm IN (
               SELECT h.mdo_plan_nm FROM completed_headers h
               WHERE NOT h.archived AND h.status = 'C') AS changed
    FROM plan_members
)
