-- uses: live_headers, live_members, stored_holds, carried_styles, style_rows
WITH held AS (
    SELECT * FROM live_members SEMI JOIN stored_holds USING (style, colour, store)
), alone AS (
    SELECT m.*
    FROM live_members m
    WHERE m.style IN (SELECT s.style FROM style_rows s WHERE s.mdo_exclude = 'Y')
      AND NOT EXISTS (SELECT 1 FROM carried_styles c
                      WHERE c.mdo_plan_nm = m.mdo_plan_nm AND c.style <> m.style)
), judged AS (
    SELECT mdo_plan_nm,
           EXISTS (SELECT 1 FROM held m WHERE m.mdo_plan_nm = h.mdo_plan_nm)
               AND NOT EXISTS (SELECT 1 FROM live_members m
                               WHERE m.mdo_plan_nm = h.mdo_plan_nm
                                 AND m.action_cd <> 4) AS all_withdrawn,
           EXISTS (SELECT 1 FROM alone m WHERE m.mdo_plan_nm = h.mdo_plan_nm) AS only_excluded
    FROM live_headers h
    WHERE action_cd <> 4 AND status <> 'C'
)
SELECT *, count(*) AS headers_updated FROM judged WHERE all_withdrawn OR only_excluded GROUP BY ALL
