-- uses: product_markdowns, live_members, live_headers
SELECT mdo_plan_nm, style, colour, store, count(DISTINCT price_change) AS change_cnt,
       min(active_date) AS first_active_date, max(active_date) AS last_active_date
FROM live_members m
JOIN product_markdowns USING (style, colour, store)
JOIN live_headers USING (mdo_plan_nm)
WHERE m.action_cd <> 4 AND active_date BETWEEN start_dt AND end_dt
GROUP BY ALL
