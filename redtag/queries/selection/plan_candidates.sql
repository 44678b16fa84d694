-- uses: receipt_dates, classify_items, style_rows
WITH paired AS (
    SELECT DISTINCT r.style, r.colour, r.cluster_group_id, c.mdo_uda, c.mdo_value, c.merch_type,
           c.season_code, m.chain_id, m.group_no, m.dept,
           if(c.mdo_value IS NULL, m.class, 0) AS class,
           c.mdo_value_desc,
           concat(m.group_no, ' ', m.group_name, ' ', m.dept, ' ', m.dept_name, ' ',
                  if(c.mdo_value IS NULL,
                     concat(m.class, ' ', m.class_name),
                     concat('MLT ', c.mdo_value, ' ', c.mdo_value_desc))) AS mdo_plan_desc,
           r.first_received, r.last_received
    FROM receipt_dates r
    JOIN classify_items c ON c.style = r.style AND c.colour = r.colour
    JOIN style_rows s ON s.style = r.style
    JOIN merch_classes m ON m.dept = s.dept AND m.class = s.class
    WHERE NOT r.planned AND c.exclude_uda IS NULL AND m.send_to_mdo = 'Y' AND m.group_no IS NOT NULL
)
SELECT * REPLACE (min(first_received) OVER colours AS first_received,
                  max(last_received) OVER colours AS last_received)
FROM paired
WINDOW colours AS (
    PARTITION BY style, cluster_group_id, merch_type, season_code, mdo_uda, mdo_value)
