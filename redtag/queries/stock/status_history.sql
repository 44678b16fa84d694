WITH weekly AS (
    SELECT geo_id, prod_id, snapshot_dt,
           CASE WHEN bool_or(status = 'CLEARANCE') THEN 'CLEARANCE'
                WHEN bool_or(status = 'ACTIVE') THEN 'ACTIVE'
                ELSE 'OTHER'
           END AS week_status
    FROM geo_prod
    WHERE geo_id IS NOT NULL AND prod_id IS NOT NULL
    GROUP BY geo_id, prod_id, snapshot_dt
), islands AS (
    SELECT *, snapshot_dt - 7 * (row_number() OVER (
               PARTITION BY geo_id, prod_id, week_status ORDER BY snapshot_dt))::INT AS island
    FROM weekly
)
SELECT geo_id, prod_id, min(snapshot_dt) AS from_dt, max(snapshot_dt) AS to_dt,
       week_status AS status, count(*) AS week_cnt
FROM islands
GROUP BY geo_id, prod_id, week_status, island
