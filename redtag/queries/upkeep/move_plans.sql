-- uses: moved_headers, move_members
SELECT mdo_plan_nm, merch_type, source, status, action_cd, end_dt, sell_through_type,
       inv_pool_geo_lvl, max_disc_pct_for_next_markdn,
       (SELECT count(*) FROM move_members m WHERE m.mdo_plan_nm = h.mdo_plan_nm) AS member_cnt
FROM moved_headers h
