SELECT * REPLACE (if(NOT archived AND end_dt < $run_date, 'C', status) AS status,
                  if(NOT archived AND end_dt < $run_date, $run_date, update_dt) AS update_dt)
FROM plan_headers
