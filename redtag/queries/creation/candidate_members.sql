-- uses: bucketed_candidates, eligible_pairs, store_groups
SELECT *,
       CASE WHEN style_cnt < 1000 AND store_cnt < 140000 THEN base_name
            WHEN style_cnt > 300 THEN base_name || '_' || lpad(style_bucket::VARCHAR, 2, ' ')
       END AS mdo_plan_nm
FROM (
    SELECT *, count(*) OVER (PARTITION BY base_name) AS store_cnt
    FROM bucketed_candidates
    JOIN (SELECT * FROM eligible_pairs JOIN store_groups USING (store))
    USING (style, colour, cluster_group_id)
)
