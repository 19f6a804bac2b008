SELECT 'accidents' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM accidents
UNION ALL SELECT 'parties', CAST(count(*) AS BIGINT) FROM parties
UNION ALL SELECT 'cause_codes', CAST(count(*) AS BIGINT) FROM cause_codes
UNION ALL SELECT 'vehicle_codes', CAST(count(*) AS BIGINT) FROM vehicle_codes
