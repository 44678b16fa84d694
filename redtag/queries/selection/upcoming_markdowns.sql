-- uses: dated_candidates, eligible_pairs, store_groups
SELECT earliest + ((8 - isodow(earliest)) % 7)::INT AS run_date, dept, merch_type,
       count(DISTINCT (style, colour)) AS product_cnt,
       count(DISTINCT (style, colour, store)) AS geo_prod_cnt
FROM (SELECT style, colour, cluster_group_id, dept, merch_type, min(start_date) AS earliest
      FROM dated_candidates
      GROUP BY ALL
      HAVING NOT bool_or(due) AND earliest IS NOT NULL)
JOIN (SELECT * FROM eligible_pairs JOIN store_groups USING (store))
USING (style, colour, cluster_group_id)
GROUP BY ALL
