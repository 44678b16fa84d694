-- uses: dated_candidates
SELECT DISTINCT style, colour, cluster_group_id, mdo_uda, mdo_value, merch_type, rank, pcms_mkdn,
       start_date, due, move_to_fab, end_date
FROM dated_candidates
