-- Contacted, won and won per 100 contacted, rounded half up to one decimal.
SELECT contacted, won,
       CASE WHEN contacted > 0 THEN CAST(round(CAST(won AS DECIMAL(38, 6)) * 100 / contacted, 1) AS DOUBLE) ELSE 0.0 END AS rate
FROM (SELECT count(*) FILTER (WHERE status = 'contacted') AS contacted,
             count(*) FILTER (WHERE status = 'won') AS won FROM leads)
