-- uses: eligible_pairs, new_stores, store_groups, live_members
SELECT r.*, EXISTS (
           SELECT 1 FROM live_members m
           WHERE m.style = r.style AND m.colour = r.colour
             AND m.cluster_group_id = r.cluster_group_id) AS planned
FROM (
    SELECT style, colour, cluster_group_id,
           min(first_received)::DATE AS first_received, max(last_received)::DATE AS last_received
    FROM (SELECT *, loc AS store FROM geo_prod
          WHERE snapshot_dt = $run_date AND status IN ('ACTIVE', 'CLEARANCE'))
    SEMI JOIN eligible_pairs USING (style, colour, store)
    ANTI JOIN new_stores USING (store)
    JOIN store_groups USING (store)
    GROUP BY ALL
) r
