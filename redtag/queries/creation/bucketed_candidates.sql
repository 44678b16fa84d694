-- uses: named_candidates
SELECT *, ceil(row_no / 300)::BIGINT AS style_bucket
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY base_name
               ORDER BY style, colour, cluster_group_id, mdo_uda NULLS LAST, mdo_value NULLS LAST,
                        end_dt) AS row_no,
           count(*) OVER (PARTITION BY base_name) AS style_cnt
    FROM named_candidates
)
