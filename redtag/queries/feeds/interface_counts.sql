-- uses: live_headers, live_members
SELECT interface_type, ($run_date)::TIMESTAMP AS interface_date, waiting AS ins_count,
       0::BIGINT AS upd_count, 0::BIGINT AS del_count, waiting AS total_count
FROM (SELECT unnest(['STG_MDO_IMPORT_PLAN', 'STG_MDO_IMPORT_PLAN_52']) AS interface_type,
             count(*) AS waiting
      FROM live_headers WHERE status = 'N'
      UNION ALL
      SELECT 'STG_MDO_IMPORT_PLAN_MEMBER', count(*) FROM live_members WHERE status = 'N')
