-- uses: sku_rows, item_attributes, sku_merch_types, classify_items
SELECT s.dept,
       CASE WHEN c.item IS NOT NULL THEN if(c.exclude_uda IS NULL, 'classified', 'excluded')
            WHEN a.item IS NULL THEN 'no_season'
            WHEN a.season_uda > 10 AND s.item NOT IN (
                SELECT t.item FROM sku_merch_types t WHERE t.colour IS NOT NULL)
                THEN 'several_seasons'
            WHEN s.colour IS NULL THEN 'no_colour'
            WHEN a.mdo_uda IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM plan_setup p
                WHERE p.uda_lookup.uda_id = a.mdo_uda AND p.uda_lookup.uda_value = a.mdo_value)
                THEN 'unknown_group'
            ELSE 'other_variant'
       END AS outcome,
       count(*) AS sku_cnt
FROM sku_rows s
LEFT JOIN item_attributes a ON a.item = s.item
LEFT JOIN classify_items c ON c.item = s.item
GROUP BY 1, 2
