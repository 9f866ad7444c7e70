-- Leads, contacted, replied and won per city.
SELECT city, count(*) AS leads,
       count(*) FILTER (WHERE contacted_at IS NOT NULL OR status IN ('contacted', 'replied', 'won', 'lost')) AS contacted,
       count(*) FILTER (WHERE status IN ('replied', 'won', 'lost')) AS replied,
       count(*) FILTER (WHERE status = 'won') AS won,
       (count(*) FILTER (WHERE status = 'won')) / count(*) AS won_share
FROM leads GROUP BY city
