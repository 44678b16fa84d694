-- uses: override_rules, candidate_overrides
WITH judged AS (
    SELECT *, rank = min(rank) OVER (
               PARTITION BY style, colour, cluster_group_id, mdo_uda, mdo_value) AS won
    FROM candidate_overrides
), contested AS (
    SELECT *, count(*) FILTER (won) OVER (
               PARTITION BY style, colour, cluster_group_id, mdo_uda, mdo_value) AS winners
    FROM judged
)
SELECT r.setup_id, r.rank,
       count(m.setup_id) AS matched_cnt,
       count(*) FILTER (m.won) AS won_cnt,
       count(*) FILTER (m.won AND m.winners > 1) AS tied_cnt,
       CASE WHEN matched_cnt = 0 THEN 'unused'
            WHEN won_cnt = 0 THEN 'shadowed'
            WHEN tied_cnt > 0 THEN 'ambiguous'
            ELSE 'ok'
       END AS verdict
FROM override_rules r
LEFT JOIN contested m ON m.setup_id = r.setup_id
GROUP BY r.setup_id, r.rank
