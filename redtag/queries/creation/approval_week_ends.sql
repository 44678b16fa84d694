-- uses: due_candidates, week_approvals
SELECT e.group_no, e.end_date, w.bow_date + 6 AS end_dt, w.week_no, w.label AS date_yy_mm
FROM (SELECT DISTINCT group_no, end_date FROM due_candidates WHERE kept) e
JOIN week_approvals w ON w.group_no = e.group_no AND w.approved AND w.bow_date <= e.end_date
QUALIFY row_number() OVER (PARTITION BY e.group_no, e.end_date ORDER BY w.bow_date DESC) = 1
