-- uses: live_headers, live_members
WITH relinked AS (
    SELECT * REPLACE (if(renamed, left(mdo_plan_nm, 100), mdo_plan_nm) AS mdo_plan_nm)
    FROM (SELECT *, coalesce(mdo_plan_nm NOT IN (SELECT h.mdo_plan_nm FROM live_headers h)
                             AND left(mdo_plan_nm, 100) IN (SELECT h.mdo_plan_nm FROM live_headers h),
                             false) AS renamed
          FROM live_members)
), members AS (
    SELECT mdo_plan_nm, count(*) AS all_cnt, count(*) FILTER (renamed) AS relinked_cnt,
           count(DISTINCT (geo_id, prod_id, style, colour, store, action_cd, status,
                           cluster_group_id)) AS distinct_cnt,
           bool_or(mdo_plan_nm IN (SELECT h.mdo_plan_nm FROM live_headers h)) AS headed
    FROM relinked
    GROUP BY mdo_plan_nm
)
SELECT 'plan_members' AS table_name, mdo_plan_nm, if(headed, distinct_cnt, 0) AS kept_cnt,
       if(headed, 0, all_cnt) AS orphan_cnt, if(headed, all_cnt - distinct_cnt, 0) AS repeat_cnt,
       relinked_cnt
FROM members
UNION ALL
SELECT 'plan_headers', mdo_plan_nm, count(DISTINCT h), 0, count(*) - count(DISTINCT h), 0
FROM live_headers h
GROUP BY mdo_plan_nm
