-- uses: sku_rows
WITH lines AS (
    SELECT * FROM price_changes WHERE status = 'D' AND ticket_color IN ('5', '6', '7', 'K')
)
SELECT style, colour, store, price_change, active_date FROM lines JOIN sku_rows ON sku = item
UNION
SELECT style, colour, store, price_change, active_date FROM lines JOIN sku_rows ON sku = style
