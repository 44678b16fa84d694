-- uses: product_markdowns, store_groups
SELECT DISTINCT style, colour, cluster_group_id, price_change
FROM product_markdowns JOIN store_groups USING (store)
WHERE active_date BETWEEN $run_date - 7 AND $run_date
