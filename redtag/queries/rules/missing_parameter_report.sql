-- uses: audit_missing_parameters
SELECT DISTINCT season_code, group_no, dept, class, mdo_uda FROM audit_missing_parameters
