-- uses: completed_headers, archived_names, erased_names
SELECT *,
       if(archived OR mdo_plan_nm IN (FROM archived_names),
          if(mdo_plan_nm IN (FROM erased_names), 'erased', 'archived'), 'live') AS place
FROM completed_headers
