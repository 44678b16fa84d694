-- uses: style_rows, plannable_styles, regular_stores, live_members, stored_holds
-- uses: kill_price_items, find_eligible
WITH pairs AS (
    SELECT geo_id, prod_id, style, colour, loc AS store,
           count(*) FILTER (status IN ('ACTIVE', 'CLEARANCE')) AS on_sale,
           count(*) FILTER (status IN ('ACTIVE', 'CLEARANCE') AND colour IS NOT NULL
                            AND insert_dt < $run_date) AS introduced
    FROM geo_prod
    WHERE snapshot_dt = $run_date
    GROUP BY ALL
), marks AS (
    SELECT geo_id, prod_id, style, colour, store, list(mark) AS marks
    FROM (
        SELECT *, 'member' AS mark FROM live_members
        UNION ALL BY NAME
        SELECT *, 'held' AS mark FROM stored_holds WHERE end_dt >= $run_date
        UNION ALL BY NAME
        SELECT *, 'late_join' AS mark FROM find_eligible WHERE mdo_plan_nm IS NOT NULL
    )
    GROUP BY ALL
)
SELECT s.dept,
       CASE WHEN p.on_sale = 0 THEN 'status'
            WHEN p.introduced = 0 THEN 'not_introduced'
            WHEN ok_style.style IS NULL THEN 'style'
            WHEN ok_store.store IS NULL THEN 'store'
            WHEN list_contains(m.marks, 'member') THEN 'member'
            WHEN list_contains(m.marks, 'held') THEN 'held'
            WHEN k.store IS NOT NULL THEN 'kill_price'
            WHEN list_contains(m.marks, 'late_join') THEN 'late_join'
            ELSE 'open'
       END AS outcome,
       count(*) AS geo_prod_cnt
FROM pairs p
LEFT JOIN style_rows s ON s.style = p.style
LEFT JOIN plannable_styles ok_style ON ok_style.style = p.style
LEFT JOIN regular_stores ok_store ON ok_store.store = p.store
LEFT JOIN kill_price_items k ON k.style = p.style AND k.colour = p.colour AND k.store = p.store
LEFT JOIN marks m
  ON m.geo_id IS NOT DISTINCT FROM p.geo_id AND m.prod_id IS NOT DISTINCT FROM p.prod_id
 AND m.style = p.style AND m.colour = p.colour AND m.store = p.store
GROUP BY ALL
