-- Email outbox for 2026-09-01 (chat disabled): the oldest email queue cut to the remaining quota, then unlisted.
WITH RECURSIVE req AS (
  SELECT row_number() OVER (ORDER BY id) AS n, id, nullif(phone, '') AS phone, nullif(email, '') AS email,
         reason, created_at
  FROM blacklist),
walk AS (
  SELECT CAST(0 AS BIGINT) AS n, CAST([] AS VARCHAR[]) AS phones, CAST([] AS VARCHAR[]) AS emails,
         CAST(NULL AS BIGINT) AS id, false AS accepted
  UNION ALL
  SELECT r.n,
         CASE WHEN a.ok AND r.phone IS NOT NULL THEN list_append(w.phones, r.phone) ELSE w.phones END,
         CASE WHEN a.ok AND r.email IS NOT NULL THEN list_append(w.emails, r.email) ELSE w.emails END,
         r.id, a.ok
  FROM walk w JOIN req r ON r.n = w.n + 1,
       LATERAL (SELECT (r.phone IS NULL OR NOT list_contains(w.phones, r.phone))
                   AND (r.email IS NULL OR NOT list_contains(w.emails, r.email)) AS ok) a),
decided AS (SELECT req.*, walk.accepted FROM req JOIN walk ON walk.n = req.n),
sent AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT lead_id, channel, sent_at FROM delivery_receipts
                             WHERE ok AND channel = 'email' AND CAST(sent_at AS DATE) = DATE '2026-09-01')),
queue AS (
  SELECT id, name, city, source, email, CAST(row_number() OVER (ORDER BY created_at, id) - 1 AS INTEGER) AS position
  FROM leads WHERE contactable AND status = 'new' AND email IS NOT NULL AND email <> ''
  QUALIFY position < greatest(0, 40 - (SELECT n FROM sent))),
kept AS (
  SELECT * FROM queue q
  WHERE NOT EXISTS (SELECT 1 FROM decided b WHERE b.accepted AND b.phone = (SELECT whatsapp FROM leads l WHERE l.id = q.id))
    AND NOT EXISTS (SELECT 1 FROM decided b WHERE b.accepted AND b.email = q.email))
SELECT id AS lead_id, 'email' AS channel, position, email AS recipient, CAST(NULL AS BIGINT) AS template_id,
  'Quick idea for ' || CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE 'there' END AS subject,
  'Hello,' || chr(10) || chr(10) || 'I came across "' || CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE 'there' END || '"'
  || CASE WHEN city IS NOT NULL AND city <> '' THEN ' in ' || city ELSE '' END
  || ' and have an idea about '
  || CASE WHEN source = 'upwork' THEN 'web and automation development' ELSE 'a modern website with online booking' END
  || '.' || chr(10) || chr(10) || 'Would a short call suit you?' || chr(10) AS body
FROM kept
