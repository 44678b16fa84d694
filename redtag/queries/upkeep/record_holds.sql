-- uses: placed_members, placed_headers, status_regressions, release_holds
SELECT DISTINCT geo_id, prod_id, style, colour, store, end_dt, $run_date AS update_dt
FROM (SELECT * FROM placed_members WHERE place = 'live' AND status = 'S')
SEMI JOIN status_regressions USING (style, colour, store)
ANTI JOIN release_holds USING (style, colour, store)
JOIN (SELECT mdo_plan_nm, end_dt FROM placed_headers WHERE place = 'live') USING (mdo_plan_nm)
