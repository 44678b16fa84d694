-- uses: new_geo_prods, classify_items, style_rows, override_rules
WITH prices AS (
    SELECT style, colour, store, max(unit_retail) AS unit_retail,
           max(coalesce(original_retail, 0))::DECIMAL(12, 4) AS original_retail
    FROM (SELECT *, loc AS store FROM geo_prod WHERE snapshot_dt = $run_date)
    SEMI JOIN new_geo_prods USING (style, colour, store)
    GROUP BY ALL
), products AS (
    SELECT DISTINCT c.style, c.colour, s.chain_id, m.group_no, s.dept, s.class, c.season_code,
           coalesce(c.mdo_uda, 0) AS mdo_uda, coalesce(c.mdo_value, 0) AS mdo_value
    FROM classify_items c
    JOIN style_rows s ON s.style = c.style
    JOIN merch_classes m ON m.dept = s.dept
), best AS (
    SELECT p.style, p.colour, r.final_disc_value_type, r.final_disc_value
    FROM products p
    JOIN override_rules r ON r.chain_id = p.chain_id AND r.group_no = p.group_no AND r.dept = p.dept
    WHERE p.class = coalesce(r.class, p.class)
      AND p.season_code = coalesce(r.season_code, p.season_code)
      AND p.mdo_uda = coalesce(r.mdo_uda, p.mdo_uda)
      AND p.mdo_value = coalesce(r.mdo_value, p.mdo_value)
    QUALIFY rank() OVER (PARTITION BY p.style, p.colour ORDER BY r.rank NULLS LAST) = 1
), priced AS (
    SELECT style, colour, store, unit_retail, original_retail,
           max(if(final_disc_value_type = 1,
                  (1 - final_disc_value::DECIMAL(22, 4) * 0.01) * original_retail,
                  final_disc_value)) AS exact_price
    FROM prices JOIN best USING (style, colour)
    GROUP BY ALL
)
SELECT * EXCLUDE (exact_price), exact_price::DOUBLE AS kill_price
FROM priced
WHERE unit_retail <= exact_price
