-- Total, per-status and per-source lead counts.
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS count FROM leads
UNION ALL SELECT 'status', status, count(*) FROM leads GROUP BY status
UNION ALL SELECT 'source', source, count(*) FROM leads GROUP BY source
