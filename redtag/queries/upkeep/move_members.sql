-- uses: live_members, moving_members
SELECT m.mdo_plan_nm AS old_plan_nm,
       if(EXISTS (SELECT 1 FROM moving_members v
                  WHERE v.geo_id = m.geo_id AND v.prod_id = m.prod_id),
          replace(m.mdo_plan_nm, 'SEA', 'FAB'), m.mdo_plan_nm) AS mdo_plan_nm,
       m.* EXCLUDE (mdo_plan_nm)
FROM live_members m
