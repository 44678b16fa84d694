-- uses: audit_missing_overrides
SELECT DISTINCT 24 AS alert_code, 'Merchandise ready for markdown has no pricing policy' AS subject,
       dept
FROM audit_missing_overrides
