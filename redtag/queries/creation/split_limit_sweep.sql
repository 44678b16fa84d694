-- uses: candidate_members
SELECT limits[1] AS bucket_size, base_name,
       CASE WHEN style_cnt < limits[2] AND store_cnt < limits[3] THEN base_name
            WHEN style_cnt > limits[1]
                THEN base_name || '_' || lpad(ceil(row_no / limits[1])::BIGINT::VARCHAR, 2, ' ')
       END AS mdo_plan_nm,
       count(DISTINCT row_no) AS product_cnt, count(*) AS member_cnt,
       count(DISTINCT row_no) >= max(limits[2]) OR count(*) >= max(limits[3]) AS oversize
FROM (SELECT base_name, row_no, style_cnt, store_cnt,
             unnest([[300, 1000, 140000], [30, 100, 1400], [10, 30, 100]]) AS limits
      FROM candidate_members)
GROUP BY 1, 2, 3
