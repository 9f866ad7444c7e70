-- New leads created before April archived as skipped.
SELECT id, CASE WHEN status = 'new' AND created_at < TIMESTAMP '2026-04-01 00:00:00' THEN 'skipped' ELSE status END AS status
FROM leads
