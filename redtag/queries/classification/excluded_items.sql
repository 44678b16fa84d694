SELECT DISTINCT u.item, 'X' AS exclude_uda
FROM item_udas u
JOIN (SELECT uda_exclude.* FROM plan_setup) r ON r.uda_id = u.uda_id
WHERE r.process_id = 'MDPL'
  AND r.exclude_ind = 'Y'
  AND (u.uda_type = 'LOV' AND u.uda_value IS NOT NULL
           AND (r.uda_lov_value IS NULL OR r.uda_lov_value = u.uda_value)
       OR u.uda_type = 'FF' AND u.uda_text <> ''
           AND (coalesce(r.uda_ff_value, '') = '' OR r.uda_ff_value = u.uda_text)
       OR u.uda_type = 'DATE' AND u.uda_date IS NOT NULL
           AND (r.uda_date_value IS NULL OR r.uda_date_value = u.uda_date))
