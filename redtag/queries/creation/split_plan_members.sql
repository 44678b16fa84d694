-- uses: candidate_members
SELECT base_name, row_no, geo_id, prod_id, style, colour, store, cluster_group_id, store_cnt,
       mdo_plan_nm
FROM candidate_members
