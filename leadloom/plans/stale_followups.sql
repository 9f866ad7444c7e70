-- Contacted leads last reached before 2026-08-24 with no later follow-up, oldest first.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(follow_up_date AS DATE) END AS due
  FROM leads)
SELECT CAST(row_number() OVER (ORDER BY contacted_at, id) AS INTEGER) AS rank, id, name, city, contacted_at,
       due AS follow_up_date, whatsapp, email
FROM d
WHERE status = 'contacted' AND contacted_at IS NOT NULL AND CAST(contacted_at AS DATE) < DATE '2026-08-24'
  AND (due IS NULL OR due <= DATE '2026-08-31')
QUALIFY rank <= 50
