-- uses: plan_candidates, parameter_matches, supply_gate, plan_dates, cluster_conflicts
-- uses: named_plan_products, split_plan_members, publish_members
WITH sightings AS (
    SELECT style, colour, cluster_group_id, 'matched' AS seen FROM parameter_matches
    UNION SELECT style, colour, cluster_group_id, 'passes' FROM supply_gate WHERE passes
    UNION SELECT style, colour, cluster_group_id, 'due' FROM plan_dates WHERE due
    UNION SELECT style, colour, cluster_group_id, 'kept' FROM cluster_conflicts WHERE kept
    UNION SELECT style, colour, cluster_group_id, 'named' FROM named_plan_products
    UNION SELECT style, colour, cluster_group_id, 'sized' FROM split_plan_members
          WHERE mdo_plan_nm IS NOT NULL
    UNION SELECT style, colour, cluster_group_id, 'published' FROM publish_members
)
SELECT style, colour, cluster_group_id, merch_type, season_code,
       CASE WHEN count(*) FILTER (seen = 'matched') = 0 THEN 'no_parameter'
            WHEN count(*) FILTER (seen = 'passes') = 0 THEN 'supply'
            WHEN count(*) FILTER (seen = 'due') = 0 THEN 'not_due'
            WHEN count(*) FILTER (seen = 'kept') = 0 THEN 'conflict'
            WHEN count(*) FILTER (seen = 'named') = 0 THEN 'no_end_week'
            WHEN count(*) FILTER (seen = 'sized') = 0 THEN 'oversize'
            WHEN count(*) FILTER (seen = 'published') = 0 THEN 'no_override'
            ELSE 'planned'
       END AS outcome
FROM plan_candidates LEFT JOIN sightings USING (style, colour, cluster_group_id)
GROUP BY style, colour, cluster_group_id, merch_type, season_code
