-- Open leads due between 2026-08-31 and 2026-09-07, soonest first.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(follow_up_date AS DATE) END AS due
  FROM leads)
SELECT CAST(row_number() OVER (ORDER BY due, id) AS INTEGER) AS rank, id, name, city, due AS follow_up_date,
       status, whatsapp, email
FROM d
WHERE due BETWEEN DATE '2026-08-31' AND DATE '2026-09-07' AND status IS NOT NULL AND status NOT IN ('won', 'lost')
QUALIFY rank <= 10
