-- uses: plan_policies, live_headers
SELECT *
FROM (
    SELECT cut_name AS mdo_plan_nm, count(DISTINCT full_name) AS new_plan_cnt,
           (SELECT count(*) FROM live_headers h WHERE h.mdo_plan_nm = cut_name) AS stored_header_cnt
    FROM (SELECT mdo_plan_nm AS full_name, left(mdo_plan_nm, 100) AS cut_name FROM plan_policies)
    GROUP BY cut_name
)
WHERE new_plan_cnt > 1 OR stored_header_cnt > 0
