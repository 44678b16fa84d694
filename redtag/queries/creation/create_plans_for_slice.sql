-- uses: publish_members, classify_items
SELECT *
FROM publish_members
SEMI JOIN (SELECT * FROM classify_items WHERE merch_type = 'SEA' AND season_code = 'SU')
USING (style, colour)
