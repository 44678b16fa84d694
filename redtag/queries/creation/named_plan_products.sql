-- uses: named_candidates
SELECT DISTINCT base_name, style, colour, cluster_group_id, mdo_uda, mdo_value, pcms_mkdn, start_dt,
       end_dt
FROM named_candidates
