SELECT variable_name, row_cnt, numeric_value, numeric_value IS NOT NULL AS is_valid
FROM (
    SELECT wanted.variable_name,
           count(s.setup_id) AS row_cnt,
           CASE WHEN count(s.setup_id) = 1 THEN max(s.setting.numeric_value) END AS numeric_value
    FROM (VALUES ('MDO_PLAN_ON_ORDER_WEEKS'),
                 ('G_MDO_PLAN_ON_ORDER_WEEKS'),
                 ('MDO_PLAN_DC_ON_HANDS_THRESHOLD'),
                 ('MDO_RECOMMEND_DELAY_WEEKS_PCMS')) wanted (variable_name)
    LEFT JOIN plan_setup s ON s.setting.variable_name = wanted.variable_name
    GROUP BY wanted.variable_name
)
