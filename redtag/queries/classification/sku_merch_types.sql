-- uses: item_attributes, sku_rows, active_parameters
WITH excepted AS (
    SELECT s.item
    FROM sku_rows s
    JOIN merch_classes m ON m.dept = s.dept
    JOIN (SELECT hier_exception.* FROM plan_setup) e ON e.group_no = m.group_no
    WHERE s.dept = coalesce(e.dept, s.dept)
      AND s.class = coalesce(e.class, s.class)
      AND s.subclass = coalesce(e.subclass, s.subclass)
)
SELECT DISTINCT a.item, s.style, s.colour, c.code_desc AS season_code,
       CASE WHEN c.code_desc = 'SL' THEN 'FAB'
            WHEN a.mdo_uda IS NULL AND a.item IN (SELECT item FROM excepted) THEN 'PSEA'
            WHEN a.mdo_uda = 25 AND a.mdo_value IN (
                SELECT mdo_value FROM active_parameters WHERE mdo_uda = 25) THEN 'PSEA'
            WHEN a.mdo_uda = 25 OR s.chain_id = 6 THEN 'FAB'
            ELSE 'SEA'
       END AS merch_type,
       a.mdo_uda, a.mdo_value, a.exclude_uda
FROM item_attributes a
JOIN sku_rows s ON s.item = a.item
JOIN (SELECT code_detail.* FROM plan_setup) c
  ON c.code_type = a.season_uda::VARCHAR AND c.code = a.season_value::VARCHAR
WHERE c.code_desc IS NOT NULL
