-- uses: live_headers, live_members, store_groups
SELECT *, count(*) AS row_cnt
FROM (
    SELECT mdo_plan_nm, 'no_header' AS finding
    FROM live_members ANTI JOIN live_headers USING (mdo_plan_nm)
    UNION ALL
    SELECT mdo_plan_nm, 'no_members' FROM live_headers ANTI JOIN live_members USING (mdo_plan_nm)
    UNION ALL
    SELECT mdo_plan_nm, 'several_headers' FROM live_headers
    QUALIFY count(*) OVER (PARTITION BY mdo_plan_nm) > 1
    UNION ALL
    SELECT mdo_plan_nm, 'bad_dates' FROM live_headers
    WHERE start_dt IS NULL OR end_dt IS NULL OR end_dt <= start_dt
    UNION ALL
    SELECT mdo_plan_nm, 'repeated_members' FROM live_members
    QUALIFY row_number() OVER (PARTITION BY mdo_plan_nm, geo_id, prod_id) > 1
    UNION ALL
    SELECT mdo_plan_nm, 'open_in_complete' FROM live_members
    WHERE status <> 'C'
      AND mdo_plan_nm IN (SELECT h.mdo_plan_nm FROM live_headers h WHERE h.status = 'C')
    UNION ALL
    SELECT mdo_plan_nm, 'outside_cluster_group'
    FROM live_members ANTI JOIN store_groups USING (store, cluster_group_id)
)
GROUP BY ALL
