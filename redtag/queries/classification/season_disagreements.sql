-- uses: product_variants
SELECT * FROM product_variants WHERE variant_cnt > 1
