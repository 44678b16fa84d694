-- uses: completed_headers
SELECT mdo_plan_nm
FROM completed_headers
WHERE NOT archived AND status = 'C' AND end_dt + 30 < $run_date
