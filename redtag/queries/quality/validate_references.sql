-- uses: style_rows, sku_rows
SELECT *, count(*) AS row_cnt
FROM (
    SELECT 'geo_prod' AS table_name, 'style' AS column_name, style AS missing_id
    FROM geo_prod ANTI JOIN style_rows USING (style)
    UNION ALL
    SELECT 'item_master', 'style', style FROM item_master ANTI JOIN style_rows USING (style)
    UNION ALL
    SELECT 'plan_members', 'style', style FROM plan_members ANTI JOIN style_rows USING (style)
    UNION ALL
    SELECT 'supply_lines', 'sku', sku FROM supply_lines ANTI JOIN sku_rows ON item = sku
    UNION ALL
    SELECT 'item_udas', 'item', item FROM item_udas ANTI JOIN item_master USING (item)
    UNION ALL
    SELECT 'price_changes', 'sku', sku FROM price_changes ANTI JOIN item_master ON item = sku
    UNION ALL
    SELECT 'geo_prod', 'loc', loc FROM geo_prod ANTI JOIN store_master ON store = loc
    UNION ALL
    SELECT 'price_changes', 'store', store FROM price_changes ANTI JOIN store_master USING (store)
    UNION ALL
    SELECT 'plan_members', 'store', store FROM plan_members ANTI JOIN store_master USING (store)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
