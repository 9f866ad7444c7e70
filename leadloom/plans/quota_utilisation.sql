WITH limits(channel, daily_limit) AS (VALUES ('whatsapp', 20), ('email', 40)),
sends AS (
  SELECT DISTINCT lead_id, channel, sent_at, CAST(sent_at AS DATE) AS day
  FROM delivery_receipts WHERE ok AND channel IN ('whatsapp', 'email') AND sent_at IS NOT NULL
),
ends AS (SELECT min(day) AS a, max(day) AS b FROM sends),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM ends)
SELECT d.day, l.channel, count(s.day) AS sent, l.daily_limit, count(s.day) / l.daily_limit AS utilisation
FROM days d CROSS JOIN limits l LEFT JOIN sends s ON s.day = d.day AND s.channel = l.channel
GROUP BY d.day, l.channel, l.daily_limit
