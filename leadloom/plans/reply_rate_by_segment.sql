-- Reply and win rates of reached leads per source and category.
SELECT source, category, count(*) AS contacted,
       count(*) FILTER (WHERE status IN ('replied', 'won', 'lost')) AS replied,
       count(*) FILTER (WHERE status = 'won') AS won,
       (count(*) FILTER (WHERE status IN ('replied', 'won', 'lost'))) / count(*) AS reply_rate,
       (count(*) FILTER (WHERE status = 'won')) / count(*) AS win_rate
FROM leads WHERE contacted_at IS NOT NULL OR status IN ('contacted', 'replied', 'won', 'lost')
GROUP BY source, category
