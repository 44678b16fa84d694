-- uses: plan_candidates, style_stock
SELECT threshold, dept, count(*) AS product_cnt,
       count(*) FILTER (wh_stock > threshold) AS wh_blocked_cnt,
       count(*) FILTER (max_pack_stock > threshold) AS pack_blocked_cnt,
       count(*) FILTER (wh_stock > threshold OR max_pack_stock > threshold) AS blocked_cnt
FROM (SELECT DISTINCT style, colour, dept, unnest([0, 65, 130, 260, 520, 1040]) AS threshold
      FROM plan_candidates WHERE merch_type IN ('FAB', 'SEA'))
LEFT JOIN style_stock USING (style)
GROUP BY ALL
