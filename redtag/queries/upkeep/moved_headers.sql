-- uses: live_headers, moving_members, move_members
WITH copies AS (
    SELECT * REPLACE (replace(mdo_plan_nm, 'SEA', 'FAB') AS mdo_plan_nm,
                      'FAB' AS merch_type,
                      concat(source, '_FAB') AS source,
                      NULL::INT AS inv_pool_geo_lvl,
                      NULL::DECIMAL(12, 4) AS max_disc_pct_for_next_markdn)
    FROM (SELECT * FROM live_headers SEMI JOIN moving_members USING (mdo_plan_nm))
), emptied AS (
    SELECT mdo_plan_nm FROM moving_members EXCEPT SELECT mdo_plan_nm FROM move_members
)
SELECT *
FROM (SELECT * FROM live_headers
      UNION ALL
      SELECT * FROM copies ANTI JOIN live_headers USING (mdo_plan_nm))
ANTI JOIN emptied USING (mdo_plan_nm)
