SELECT * EXCLUDE (archived) FROM plan_headers WHERE NOT archived
