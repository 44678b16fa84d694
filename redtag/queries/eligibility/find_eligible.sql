-- uses: eligible_pairs, receipt_dates, store_groups, live_members, live_headers
WITH offers AS (
    SELECT e.*, m.mdo_plan_nm, m.cluster_group_id
    FROM eligible_pairs e
    JOIN store_groups g ON g.store = e.store
    JOIN (SELECT DISTINCT mdo_plan_nm, style, colour, cluster_group_id FROM live_members) m
      ON m.style = e.style AND m.colour = e.colour AND m.cluster_group_id = g.cluster_group_id
    WHERE m.mdo_plan_nm IN (
              SELECT mdo_plan_nm FROM live_headers WHERE status <> 'C' AND action_cd <> 4)
      AND EXISTS (SELECT 1 FROM receipt_dates r
                  WHERE r.planned AND r.style = e.style AND r.colour = e.colour)
    QUALIFY row_number() OVER (
        PARTITION BY e.geo_id, e.prod_id
        ORDER BY m.mdo_plan_nm DESC, m.cluster_group_id DESC, e.style DESC, e.colour DESC,
                 e.store DESC) = 1
)
SELECT e.*, o.mdo_plan_nm, o.cluster_group_id
FROM eligible_pairs e
LEFT JOIN offers o
  ON o.geo_id IS NOT DISTINCT FROM e.geo_id AND o.prod_id IS NOT DISTINCT FROM e.prod_id
 AND o.style = e.style AND o.colour = e.colour AND o.store = e.store
