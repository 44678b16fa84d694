-- uses: due_candidates
SELECT DISTINCT style, colour, cluster_group_id, mdo_uda, mdo_value, rank, pcms_mkdn, move_to_fab,
       end_date, in_conflict, kept
FROM due_candidates
