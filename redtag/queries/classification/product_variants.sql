-- uses: sku_merch_types
SELECT style, colour, count(*) AS variant_cnt, sum(n)::BIGINT AS sku_cnt,
       first(merch_type ORDER BY n, season_code, merch_type DESC) AS fewest_type,
       first(season_code ORDER BY n, season_code, merch_type DESC) AS fewest_season,
       first(merch_type ORDER BY n DESC, season_code, merch_type DESC) AS most_type,
       first(season_code ORDER BY n DESC, season_code, merch_type DESC) AS most_season
FROM (SELECT style, colour, merch_type, season_code, count(*) AS n
      FROM sku_merch_types WHERE colour IS NOT NULL GROUP BY ALL)
GROUP BY style, colour
