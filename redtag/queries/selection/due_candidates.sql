-- uses: dated_candidates, group_clusters
WITH due_rows AS (
    SELECT * FROM dated_candidates WHERE due
), conflicts AS (
    SELECT DISTINCT d.style, d.colour, b.cluster_group_id
    FROM due_rows d
    JOIN group_clusters a ON a.cluster_group_id = d.cluster_group_id
    JOIN group_clusters b
      ON b.cluster_value = a.cluster_value AND b.cluster_group_id <> a.cluster_group_id
), flagged AS (
    SELECT d.*, c.style IS NOT NULL AS in_conflict,
           min(d.rank) OVER (PARTITION BY d.style, d.colour) AS best_rank
    FROM due_rows d
    LEFT JOIN conflicts c
      ON c.style = d.style AND c.colour = d.colour AND c.cluster_group_id = d.cluster_group_id
)
SELECT *, if(in_conflict AND rank > best_rank, false, true) AS kept FROM flagged
