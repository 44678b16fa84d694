-- uses: labelled_weeks
WITH receipts AS (
    SELECT loc AS store,
           (SELECT max(w.bow_date) FROM labelled_weeks w
            WHERE g.received BETWEEN w.bow_date AND w.eow_date) AS bow_date
    FROM (SELECT loc, last_received::DATE AS received FROM geo_prod WHERE snapshot_dt = $run_date) g
)
SELECT store, bow_date, week_no, label AS fiscal_label, count(*) AS row_cnt
FROM receipts LEFT JOIN labelled_weeks USING (bow_date)
GROUP BY ALL
