SELECT setup_id, override_rule.* FROM plan_setup WHERE override_rule IS NOT NULL
