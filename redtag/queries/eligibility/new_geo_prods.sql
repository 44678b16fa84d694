-- uses: plannable_styles, regular_stores, live_members, stored_holds
SELECT geo_id, prod_id, style, colour, loc AS store
FROM geo_prod
WHERE snapshot_dt = $run_date
  AND status IN ('ACTIVE', 'CLEARANCE')
  AND colour IS NOT NULL
  AND insert_dt < $run_date
  AND style IN (SELECT style FROM plannable_styles)
  AND loc IN (SELECT store FROM regular_stores)
EXCEPT
SELECT geo_id, prod_id, style, colour, store FROM live_members
EXCEPT
SELECT geo_id, prod_id, style, colour, store FROM stored_holds WHERE end_dt >= $run_date
