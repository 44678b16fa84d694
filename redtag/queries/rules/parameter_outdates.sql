-- uses: labelled_weeks
SELECT setup_id, season_code, rank, fiscal_month_outdate, fiscal_week_outdate,
       (SELECT min(w.eow_date) FROM labelled_weeks w
        WHERE w.eow_date >= $run_date
          AND w.week_no = r.fiscal_week_outdate
          AND w.fiscal_month = r.fiscal_month_outdate) AS outdate
FROM (SELECT setup_id, parameter_rule.* FROM plan_setup WHERE parameter_rule IS NOT NULL) r
