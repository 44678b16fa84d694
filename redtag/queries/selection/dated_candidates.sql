-- uses: gated_candidates
WITH best AS (
    SELECT *, outdate - dur_days AS pivot_day
    FROM gated_candidates
    WHERE passes
    QUALIFY rank() OVER (PARTITION BY style, colour, cluster_group_id ORDER BY rank NULLS LAST) = 1
), started AS (
    SELECT *,
           CASE merch_type
               WHEN 'FAB' THEN ready
               WHEN 'PSEA' THEN if(pivot_day IS NULL OR first_received IS NULL, NULL,
                                   greatest(pivot_day, first_received))
               ELSE CASE WHEN pivot_day > first_received AND pivot_day >= last_received THEN ready
                         WHEN pivot_day < first_received THEN first_received
                    END
           END AS start_date,
           coalesce(pcms_mkdn = 'Y' OR start_date <= $run_date, false) AS due,
           if(merch_type = 'SEA'
              AND (pcms_mkdn = 'Y'
                   OR pivot_day > first_received AND pivot_day >= last_received
                      AND ready < pivot_day AND pivot_day > $run_date), 'Y', 'N') AS move_to_fab,
           if(merch_type = 'FAB' OR move_to_fab = 'Y', start_date + dur_days, outdate) AS raw_end
    FROM best
)
SELECT *,
       CASE WHEN due THEN if(raw_end > $run_date + 175, $run_date + 175, raw_end) END AS end_date
FROM started
