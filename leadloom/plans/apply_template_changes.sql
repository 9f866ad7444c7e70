-- Templates after adding one default email template, making 2 then 12 the default, and deleting 6.
WITH added AS (
  SELECT id, channel, category, subject, message, html_message, is_default, created_at FROM message_templates
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM message_templates) + 1, 'email', NULL, 'Hello {name}', 'Hi {name}', NULL, true,
         TIMESTAMP '2026-08-31 00:00:00'),
orders AS (SELECT * FROM (VALUES (0, 2), (1, 12)) AS t(o, id)),
winners AS (
  SELECT a.channel, arg_max(a.id, o.o) AS winner FROM orders o JOIN added a ON a.id = o.id GROUP BY a.channel)
SELECT a.id, a.channel, a.category, a.subject, a.message, a.html_message,
       CASE WHEN w.winner IS NOT NULL THEN a.id = w.winner ELSE a.is_default END AS is_default, a.created_at
FROM added a LEFT JOIN winners w ON w.channel = a.channel
WHERE a.id <> 6
