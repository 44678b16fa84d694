-- uses: sku_merch_types, product_variants
SELECT t.item, t.style, t.colour, t.merch_type, t.season_code, t.mdo_uda, t.mdo_value,
       d.mdo_value_desc, t.exclude_uda
FROM sku_merch_types t
JOIN product_variants v
  ON v.style = t.style AND v.colour = t.colour
 AND v.fewest_type = t.merch_type AND v.fewest_season = t.season_code
LEFT JOIN (SELECT uda_id, uda_value, max(uda_value_desc) AS mdo_value_desc
           FROM (SELECT uda_lookup.* FROM plan_setup) GROUP BY ALL) d
  ON d.uda_id = t.mdo_uda AND d.uda_value = t.mdo_value
WHERE t.mdo_uda IS NULL OR d.uda_id IS NOT NULL
