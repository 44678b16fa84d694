-- uses: live_members
WITH RECURSIVE standing AS (
    SELECT * FROM live_members WHERE mdo_plan_nm IS NOT NULL AND action_cd <> 4
), links AS (
    SELECT DISTINCT a.mdo_plan_nm, b.mdo_plan_nm AS other
    FROM standing a JOIN standing b USING (geo_id, prod_id)
), reachable AS (
    SELECT DISTINCT mdo_plan_nm, mdo_plan_nm AS other FROM standing
    UNION
    SELECT r.mdo_plan_nm, l.other FROM reachable r JOIN links l ON l.mdo_plan_nm = r.other
)
SELECT mdo_plan_nm, min(other) AS family_nm, count(*) AS family_size FROM reachable GROUP BY ALL
