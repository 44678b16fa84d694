-- uses: stored_holds, standing_members
SELECT h.*,
       (SELECT count(*) FROM standing_members m
        WHERE m.style = h.style AND m.colour = h.colour AND m.store = h.store) AS members_at_risk
FROM (
    SELECT style, colour, store, count(*) AS hold_cnt, max(end_dt) AS last_end_dt
    FROM stored_holds
    WHERE style IS NOT NULL AND colour IS NOT NULL AND store IS NOT NULL
    GROUP BY ALL
    HAVING count(*) FILTER (end_dt >= $run_date) = 0
) h
