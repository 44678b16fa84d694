WITH checked AS (
    SELECT *,
           CASE WHEN geo_id IS NULL OR prod_id IS NULL OR style IS NULL OR colour IS NULL
                     OR loc IS NULL THEN 'null_key'
                WHEN status IS NULL OR status NOT IN ('ACTIVE', 'CLEARANCE', 'INACTIVE')
                    THEN 'bad_status'
                WHEN row_number() OVER (
                         PARTITION BY geo_id, prod_id, style, colour, loc, snapshot_dt, status,
                                      unit_retail, original_retail, first_received, last_received,
                                      insert_dt) > 1 THEN 'repeat'
           END AS defect
    FROM geo_prod
), judged AS (
    SELECT snapshot_dt, loc,
           coalesce(defect,
                    if(count(*) OVER (PARTITION BY snapshot_dt, geo_id, prod_id, defect) > 1,
                       'conflict', 'accepted')) AS verdict
    FROM checked
)
SELECT *, count(*) AS row_cnt FROM judged GROUP BY ALL
