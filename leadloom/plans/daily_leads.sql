-- New leads per day since 30 days before 2026-08-31.
SELECT CAST(created_at AS DATE) AS day, count(*) AS count
FROM leads WHERE created_at >= TIMESTAMP '2026-08-01 00:00:00'
GROUP BY 1 ORDER BY 1
