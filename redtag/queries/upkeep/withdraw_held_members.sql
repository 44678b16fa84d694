-- uses: live_members, standing_members, stored_holds
WITH triggers AS (
    SELECT DISTINCT style, colour, store, true AS triggered
    FROM standing_members SEMI JOIN stored_holds USING (style, colour, store)
)
SELECT m.* REPLACE (if(triggered, 4, action_cd) AS action_cd, if(triggered, 'N', status) AS status)
FROM live_members m LEFT JOIN triggers USING (style, colour, store)
