-- Open follow-ups due per day from 2026-08-31 to 2026-09-30.
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(follow_up_date AS DATE) END AS due
  FROM leads)
SELECT due AS day, count(*) AS due FROM d
WHERE due BETWEEN DATE '2026-08-31' AND DATE '2026-09-30' AND status IS NOT NULL AND status NOT IN ('won', 'lost')
GROUP BY due ORDER BY due
