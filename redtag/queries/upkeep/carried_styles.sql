-- uses: live_members
SELECT DISTINCT mdo_plan_nm, style
FROM live_members
SEMI JOIN (SELECT * FROM geo_prod WHERE snapshot_dt = $run_date AND status <> 'INACTIVE')
USING (geo_id, prod_id)
