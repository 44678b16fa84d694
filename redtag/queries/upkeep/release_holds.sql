-- uses: stored_holds, placed_members
SELECT *
FROM stored_holds
ANTI JOIN (SELECT * FROM placed_members WHERE place <> 'live' AND status = 'C')
USING (geo_id, prod_id)
