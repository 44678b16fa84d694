-- uses: pack_styles, stock_blocked_styles
WITH RECURSIVE links AS (
    SELECT DISTINCT a.style, b.style AS other FROM pack_styles a JOIN pack_styles b USING (pack_no)
), reachable AS (
    SELECT style, other FROM links
    UNION
    SELECT r.style, l.other FROM reachable r JOIN links l ON l.style = r.other
)
SELECT style, min(other) AS family_id, count(*) AS family_size,
       bool_or(other IN (SELECT b.style FROM stock_blocked_styles b)) AS family_blocked
FROM reachable
GROUP BY style
