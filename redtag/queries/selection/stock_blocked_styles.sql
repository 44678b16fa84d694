-- uses: style_stock
SELECT * FROM style_stock WHERE wh_stock > 260 OR max_pack_stock > 260
