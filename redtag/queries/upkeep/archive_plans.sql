-- uses: placed_headers, placed_members
SELECT mdo_plan_nm, place, count(*) FILTER (is_header) AS header_cnt,
       count(*) FILTER (NOT is_header) AS member_cnt
FROM (SELECT mdo_plan_nm, place, true AS is_header FROM placed_headers
      UNION ALL
      SELECT mdo_plan_nm, place, false FROM placed_members)
GROUP BY ALL
