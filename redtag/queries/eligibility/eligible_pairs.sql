-- uses: new_geo_prods, kill_price_items
SELECT * FROM new_geo_prods ANTI JOIN kill_price_items USING (style, colour, store)
