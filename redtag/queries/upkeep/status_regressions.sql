SELECT geo_id, prod_id, style, colour, loc AS store,
       sum(if(snapshot_dt = $run_date - 7, score, 0))::BIGINT AS old_status,
       sum(if(snapshot_dt = $run_date, score, 0))::BIGINT AS new_status
FROM (SELECT *, CASE status WHEN 'ACTIVE' THEN 1 WHEN 'CLEARANCE' THEN 2 ELSE 0 END AS score
      FROM geo_prod)
GROUP BY ALL
HAVING new_status < old_status
