WITH weeks AS (
    SELECT *, max(week_no) OVER (PARTITION BY year_no, half_no, month_no) AS month_weeks,
           (SELECT min(later.eom_date) FROM fiscal_weeks later
            WHERE later.eom_date > w.eom_date) AS next_eom_date
    FROM fiscal_weeks w
), openings AS (
    SELECT store, store_open_date,
           CASE WHEN month_weeks = 4 AND week_no <= 2 THEN eom_date
                WHEN month_weeks = 5 AND week_no <= 3 THEN eom_date
                WHEN month_weeks IN (4, 5) THEN next_eom_date
           END AS new_store_eod
    FROM store_master
    JOIN weeks ON store_open_date BETWEEN bow_date AND eow_date
    WHERE loc_type = 'S' AND store_close_date IS NULL AND store_open_date > $run_date - 60
    QUALIFY row_number() OVER (PARTITION BY store ORDER BY bow_date DESC) = 1
)
SELECT * FROM openings WHERE new_store_eod >= $run_date
