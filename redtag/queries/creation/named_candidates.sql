-- uses: due_candidates, approval_week_ends, labelled_weeks
SELECT DISTINCT
       concat(season_code, '-', dept, '-', if(mdo_value IS NULL, class::VARCHAR, 'MLT'), '-CL-',
              (SELECT max(s.cluster_group.cluster_group_name) FROM plan_setup s
               WHERE s.cluster_group.cluster_group_id = c.cluster_group_id),
              '-', merch_type, '-',
              (SELECT label FROM labelled_weeks WHERE $run_date BETWEEN bow_date AND eow_date
               ORDER BY bow_date DESC LIMIT 1),
              '-', date_yy_mm,
              if(mdo_value IS NULL, '', '-' || left(concat(mdo_value, '-', mdo_value_desc), 55)),
              if(pcms_mkdn = 'Y', '-P', '')) AS base_name,
       style, colour, cluster_group_id, mdo_uda, mdo_value, pcms_mkdn, $run_date AS start_dt,
       end_dt, merch_type, season_code, chain_id, group_no, dept, class, mdo_plan_desc
FROM due_candidates c
JOIN approval_week_ends USING (group_no, end_date)
WHERE kept AND end_dt > $run_date
