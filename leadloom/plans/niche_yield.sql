-- Local leads per niche: count, mean score and reachability.
SELECT category, count(*) AS leads, avg(score) AS avg_score,
       count(*) FILTER (WHERE email IS NOT NULL AND email <> '') AS with_email,
       count(*) FILTER (WHERE whatsapp IS NOT NULL AND whatsapp <> '') AS with_whatsapp,
       count(*) FILTER (WHERE contactable) AS contactable
FROM leads WHERE source IN ('osm', 'google_maps') AND category IS NOT NULL AND category <> ''
GROUP BY category
