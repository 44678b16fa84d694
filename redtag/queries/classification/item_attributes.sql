-- uses: excluded_items
WITH codes AS (
    SELECT code_detail.* FROM plan_setup
), season_entries AS (
    SELECT DISTINCT item, uda_value, code_desc
    FROM item_udas
    JOIN codes ON code_type = '10' AND code = uda_value::VARCHAR AND code_desc IS NOT NULL
    WHERE uda_type = 'LOV' AND uda_id = 10
), group_entries AS (
    SELECT DISTINCT item, uda_value
    FROM item_udas
    WHERE uda_type = 'LOV' AND uda_id = 25
      AND EXISTS (SELECT 1 FROM codes WHERE code_type = '25' AND code_desc = 'MDO_GRP')
)
SELECT *
FROM (SELECT item, (10 * count(*))::INT AS season_uda, sum(uda_value)::INT AS season_value
      FROM season_entries GROUP BY item)
LEFT JOIN (SELECT item, (25 * count(*))::INT AS mdo_uda, sum(uda_value)::INT AS mdo_value
           FROM group_entries GROUP BY item) USING (item)
LEFT JOIN excluded_items USING (item)
