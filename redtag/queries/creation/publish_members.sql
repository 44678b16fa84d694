-- uses: split_plan_members, plan_policies
SELECT DISTINCT left(mdo_plan_nm, 100) AS mdo_plan_nm, geo_id, prod_id, style, colour, store,
       1 AS action_cd, 'N' AS status, cluster_group_id
FROM split_plan_members SEMI JOIN plan_policies USING (mdo_plan_nm)
