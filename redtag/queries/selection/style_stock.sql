-- uses: pack_styles
WITH loose AS (
    SELECT style, sum(stock_on_hand) AS stock
    FROM supply_lines WHERE kind = 'WH_STOCK' AND style IS NOT NULL GROUP BY style
), packs AS (
    SELECT pack_no, sum(stock_on_hand) AS stock
    FROM supply_lines WHERE kind = 'PACK_STOCK' GROUP BY pack_no
), packed AS (
    SELECT style, max(stock) AS stock FROM pack_styles JOIN packs USING (pack_no) GROUP BY style
)
SELECT style, coalesce(loose.stock, 0)::DECIMAL(22, 4) AS wh_stock,
       packed.stock::DECIMAL(22, 4) AS max_pack_stock
FROM loose FULL JOIN packed USING (style)
