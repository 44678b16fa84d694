SELECT * EXCLUDE (archived) FROM plan_members WHERE NOT archived
