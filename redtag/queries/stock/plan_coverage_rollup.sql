-- uses: style_rows, running_members
WITH units AS (
    SELECT style, colour, loc, bool_or(status = 'CLEARANCE') AS clearance,
           max(unit_retail) AS unit_retail, max(original_retail) AS original_retail
    FROM geo_prod
    WHERE snapshot_dt = $run_date AND status IN ('ACTIVE', 'CLEARANCE')
      AND style IS NOT NULL AND colour IS NOT NULL AND loc IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT u.*, c.chain_id, c.group_no, c.dept, c.class,
           u.unit_retail IS NOT NULL AND u.original_retail > 0 AS priced,
           EXISTS (SELECT 1 FROM running_members m
                   WHERE m.style = u.style AND m.colour = u.colour AND m.store = u.loc) AS planned
    FROM units u
    LEFT JOIN style_rows s ON s.style = u.style
    LEFT JOIN merch_classes c ON c.dept = s.dept AND c.class = s.class
)
SELECT (4 - bit_count(grouping(chain_id, group_no, dept, class)))::INT AS hier_level,
       chain_id, group_no, dept, class, count(*) AS geo_prod_cnt,
       count(*) FILTER (clearance) AS clearance_cnt, count(*) FILTER (planned) AS planned_cnt,
       1 - (sum(unit_retail) FILTER (priced))::DOUBLE
           / (sum(original_retail) FILTER (priced))::DOUBLE AS markdown_depth
FROM placed
GROUP BY ROLLUP (chain_id, group_no, dept, class)
HAVING count(*) > 0
