-- uses: timed_candidates
SELECT style, colour, cluster_group_id, mdo_uda, mdo_value, rank, sell_days, dur_days, outdate,
       pcms_mkdn
FROM timed_candidates
