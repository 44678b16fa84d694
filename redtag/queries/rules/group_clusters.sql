SELECT DISTINCT *
FROM (
    SELECT cluster_group.cluster_group_id AS cluster_group_id,
           unnest(cluster_group.cluster_values) AS cluster_value
    FROM plan_setup
)
WHERE cluster_group_id IS NOT NULL
