-- uses: running_members
SELECT geo_id, prod_id, count(DISTINCT mdo_plan_nm) AS plan_cnt,
       list_sort(list(DISTINCT mdo_plan_nm)) AS plan_names
FROM running_members
WHERE geo_id IS NOT NULL AND prod_id IS NOT NULL
GROUP BY ALL
HAVING plan_cnt > 1
