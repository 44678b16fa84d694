SELECT *,
       printf('%02d%02d%d', (year_no + (fiscal_month = 12)::INT) % 100, fiscal_month % 12 + 1,
              week_no) AS label
FROM (SELECT *, month_no + if(half_no % 10 = 2, 6, 0) AS fiscal_month FROM fiscal_weeks)
