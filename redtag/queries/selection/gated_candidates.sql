-- uses: timed_candidates, stock_blocked_styles
WITH orders AS (
    SELECT style, unnest([min_otb_eow_date, max_otb_eow_date]) AS due_date, cluster_group_id,
           loc IN (SELECT store FROM store_master WHERE loc_type = 'W') AS to_warehouse
    FROM supply_lines
    WHERE kind = 'ON_ORDER'
), flagged AS (
    SELECT c.*,
           EXISTS (
               SELECT 1 FROM orders o
               WHERE o.style = c.style
                 AND (o.cluster_group_id IS NULL OR o.cluster_group_id = c.cluster_group_id
                      OR o.to_warehouse)
                 AND (c.merch_type = 'SEA' AND o.due_date > c.ready
                      OR c.merch_type = 'FAB'
                         AND o.due_date BETWEEN c.ready AND c.ready + if(c.chain_id = 6, 14, 28))
           ) AS order_blocked,
           c.style IN (SELECT style FROM stock_blocked_styles) AS stock_blocked
    FROM (SELECT *, last_received + sell_days AS ready FROM timed_candidates) c
)
SELECT *, pcms_mkdn = 'Y' OR merch_type = 'PSEA' OR NOT (order_blocked OR stock_blocked) AS passes
FROM flagged
