-- Delivery attempts, successes and failures per day and channel.
SELECT CAST(sent_at AS DATE) AS day, channel, count(*) AS attempts,
       count(*) FILTER (WHERE ok) AS successes, count(*) FILTER (WHERE NOT ok) AS failures,
       (count(*) FILTER (WHERE ok)) / count(*) AS success_rate
FROM (SELECT DISTINCT lead_id, channel, sent_at, ok FROM delivery_receipts)
GROUP BY 1, 2
