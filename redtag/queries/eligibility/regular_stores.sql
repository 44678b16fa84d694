SELECT store
FROM store_master
WHERE attributes IS NOT NULL
  AND (attributes.clearance_store IS NULL OR attributes.clearance_store IN ('N', ''))
