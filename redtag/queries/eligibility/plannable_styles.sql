-- uses: style_rows, sku_rows
SELECT style
FROM style_rows
WHERE repl_ind = 'N' AND mdo_exclude IS DISTINCT FROM 'Y' AND style IN (SELECT style FROM sku_rows)
