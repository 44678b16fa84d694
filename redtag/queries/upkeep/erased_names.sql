-- uses: completed_headers, archived_names
SELECT mdo_plan_nm
FROM completed_headers
WHERE (archived OR mdo_plan_nm IN (FROM archived_names)) AND end_dt + 45 <= $run_date
