-- uses: bucketed_candidates
SELECT base_name, row_no, style, colour, cluster_group_id, style_cnt, style_bucket
FROM bucketed_candidates
