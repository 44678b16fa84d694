-- uses: live_members, standing_members, carried_styles, style_rows
SELECT * EXCLUDE (leaves)
         REPLACE (if(leaves, 4, action_cd) AS action_cd, if(leaves, 'N', status) AS status)
FROM (
    SELECT m.*,
           m.style IN (SELECT s.style FROM style_rows s WHERE s.mdo_exclude = 'Y')
               AND m.style IN (SELECT s.style FROM standing_members s)
               AND EXISTS (SELECT 1 FROM carried_styles c
                           WHERE c.mdo_plan_nm = m.mdo_plan_nm AND c.style <> m.style)
           OR m.store IN (SELECT s.store FROM store_master s
                          WHERE s.attributes.clearance_store = 'Y')
               AND m.action_cd <> 4 AND m.status <> 'C' AS leaves
    FROM live_members m
)
