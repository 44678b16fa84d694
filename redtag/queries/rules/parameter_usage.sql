-- uses: active_parameters, parameter_outdates, plan_candidates
WITH unexpired AS (
    SELECT r.*, EXISTS (
        SELECT * FROM active_parameters a
        WHERE (a.season_code, a.chain_id, a.group_no, a.cluster_group_id, a.dept, a.class,
               a.mdo_uda, a.mdo_value, a.rank, a.outdate) IS NOT DISTINCT FROM
              (r.season_code, r.chain_id, r.group_no, r.cluster_group_id, r.dept, r.class,
               r.mdo_uda, r.mdo_value, r.rank, d.outdate)) AS in_force
    FROM (SELECT setup_id, parameter_rule.* FROM plan_setup) r
    JOIN parameter_outdates d ON d.setup_id = r.setup_id
    WHERE d.season_code = 'SL' OR d.season_code <> 'SL' AND d.outdate > $run_date
), contested AS (
    SELECT r.setup_id,
           r.in_force AND r.rank IS NOT DISTINCT FROM
               min(r.rank) FILTER (r.in_force) OVER candidate AS won,
           count_if(r.in_force) OVER (candidate ORDER BY r.rank NULLS LAST) AS at_least_as_good
    FROM plan_candidates c
    JOIN unexpired r
      ON c.season_code = coalesce(r.season_code, c.season_code)
     AND c.chain_id = coalesce(r.chain_id, c.chain_id)
     AND c.group_no = coalesce(r.group_no, c.group_no)
     AND c.cluster_group_id = coalesce(r.cluster_group_id, c.cluster_group_id)
     AND c.dept = coalesce(r.dept, c.dept)
     AND c.class = coalesce(r.class, c.class)
     AND (r.mdo_uda IS NULL OR r.mdo_uda = coalesce(c.mdo_uda, 0))
     AND (r.mdo_value IS NULL OR r.mdo_value = coalesce(c.mdo_value, 0))
    WINDOW candidate AS (PARTITION BY c.style, c.colour, c.cluster_group_id, c.mdo_uda, c.mdo_value)
)
SELECT r.setup_id, r.rank,
       count(m.setup_id) AS matched_cnt,
       count(*) FILTER (m.won) AS won_cnt,
       count(*) FILTER (m.won AND m.at_least_as_good > 1) AS tied_cnt,
       CASE WHEN matched_cnt = 0 THEN 'unused'
            WHEN won_cnt = 0 THEN 'shadowed'
            WHEN tied_cnt > 0 THEN 'ambiguous'
            ELSE 'ok'
       END AS verdict
FROM unexpired r
LEFT JOIN contested m ON m.setup_id = r.setup_id
GROUP BY r.setup_id, r.rank
