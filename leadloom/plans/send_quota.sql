-- Sends logged on 2026-08-31 per channel against limits of 20 and 40.
WITH sent AS (
  SELECT channel, count(*) AS sent FROM (
    SELECT DISTINCT lead_id, channel, sent_at FROM delivery_receipts
    WHERE ok AND CAST(sent_at AS DATE) = DATE '2026-08-31') GROUP BY channel),
lim AS (SELECT * FROM (VALUES ('whatsapp', 20), ('email', 40)) AS t(channel, daily_limit))
SELECT lim.channel, CAST(coalesce(sent, 0) AS BIGINT) AS sent, CAST(daily_limit AS INTEGER) AS daily_limit,
       CAST(greatest(0, daily_limit - coalesce(sent, 0)) AS INTEGER) AS remaining
FROM lim LEFT JOIN sent USING (channel)
