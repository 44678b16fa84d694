-- uses: candidate_log, classify_items, create_plans, moving_products, publish_members
SELECT merch_type, season_code,
       count(*) FILTER (kind = 'header') AS header_cnt,
       count(*) FILTER (kind = 'member') AS member_cnt,
       count(*) FILTER (kind = 'queue') AS queue_cnt,
       count(*) FILTER (kind = 'log') AS log_cnt
FROM (
    SELECT merch_type, season_code, kind FROM plan_marks WHERE kind = 'MOVE'
    UNION ALL SELECT merch_type, season_code, 'log' FROM candidate_log
    UNION ALL SELECT merch_type, season_code, 'queue' FROM moving_products
    UNION ALL SELECT merch_type, season_code, 'header' FROM create_plans
    UNION ALL
    SELECT merch_type, season_code, 'member'
    FROM publish_members
    JOIN (SELECT DISTINCT style, colour, merch_type, season_code FROM classify_items)
    USING (style, colour)
)
WHERE merch_type IS NOT NULL AND season_code IS NOT NULL
GROUP BY merch_type, season_code
