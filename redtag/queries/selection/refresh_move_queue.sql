-- uses: moving_products
SELECT style, colour, merch_type, season_code
FROM plan_marks
WHERE kind = 'MOVE' AND (merch_type = 'SEA' AND season_code IN ('SU', 'FA', 'RS')) IS NOT TRUE
UNION ALL
SELECT * FROM moving_products WHERE merch_type = 'SEA' AND season_code IN ('SU', 'FA', 'RS')
