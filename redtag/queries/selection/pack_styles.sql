-- uses: sku_rows
SELECT DISTINCT l.pack_no, s.style
FROM supply_lines l JOIN sku_rows s ON s.item = l.sku
WHERE l.kind = 'PACK_SKU' AND l.pack_no IS NOT NULL
