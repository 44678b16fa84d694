-- uses: labelled_weeks
SELECT bow_date, eow_date, week_no, label, entry.group_no AS group_no,
       coalesce(bool_or(entry.app_flg = 1), false) AS approved
FROM (SELECT *, unnest(approvals) AS entry FROM labelled_weeks)
GROUP BY ALL
