-- Stale contacted leads due a chat follow-up (every weekday scheduled), not on a listed phone.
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
d AS (
  SELECT *, CASE WHEN regexp_full_match(follow_up_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(follow_up_date AS DATE) END AS due
  FROM leads),
stale AS (
  SELECT id, name, city, category, source, whatsapp,
         CAST(row_number() OVER (ORDER BY contacted_at, id) AS INTEGER) AS rank
  FROM d
  WHERE status = 'contacted' AND contacted_at IS NOT NULL AND CAST(contacted_at AS DATE) < DATE '2026-08-24'
    AND (due IS NULL OR due <= DATE '2026-08-31')
  QUALIFY rank <= 50),
chat_leads AS (
  SELECT * FROM stale WHERE whatsapp IS NOT NULL AND whatsapp <> ''
    AND NOT EXISTS (SELECT 1 FROM decided b WHERE b.accepted AND b.phone = stale.whatsapp)),
c AS (SELECT id, category, message FROM message_templates WHERE channel = 'whatsapp'),
cat AS (SELECT category, list_sort(list(id)) AS pool FROM c WHERE category IS NOT NULL GROUP BY category),
gen AS (SELECT list_sort(list(id)) AS pool FROM c WHERE category IS NULL),
alls AS (SELECT list_sort(list(id)) AS pool FROM c),
pools AS (
  SELECT l.*,
    CASE WHEN l.category IS NOT NULL AND l.category <> ''
         THEN coalesce(cat.pool, CASE WHEN len(gen.pool) > 0 THEN gen.pool END)
         ELSE coalesce(CASE WHEN len(gen.pool) > 0 THEN gen.pool END, CASE WHEN len(alls.pool) > 0 THEN alls.pool END)
    END AS pool
  FROM chat_leads l LEFT JOIN cat ON cat.category = l.category, gen, alls),
picked AS (
  SELECT p.*, CASE WHEN len(pool) > 0 THEN
    pool[CAST((CAST(('0x' || substr(md5('2026-08-31:' || CAST(p.id AS VARCHAR)), 1, 8)) AS UBIGINT) % len(pool)) AS BIGINT) + 1]
    END AS template_id
  FROM pools p),
rendered AS (
  SELECT p.*, p.whatsapp || '@s.whatsapp.net' AS recipient,
    CASE WHEN t.message IS NOT NULL THEN
      replace(replace(replace(t.message, '{name}', CASE WHEN p.name IS NOT NULL AND p.name <> '' THEN p.name ELSE 'there' END),
                      '{city}', CASE WHEN p.city IS NOT NULL AND p.city <> '' THEN p.city ELSE '' END),
              '{category}', CASE WHEN p.category IS NOT NULL AND p.category <> '' THEN p.category ELSE '' END)
    ELSE 'Hello ' || CASE WHEN p.name IS NOT NULL AND p.name <> '' THEN p.name ELSE 'there' END
         || CASE WHEN p.city IS NOT NULL AND p.city <> '' THEN ' in ' || p.city ELSE '' END
         || '! We have an idea about '
         || CASE WHEN p.source = 'upwork' THEN 'web development and automation' ELSE 'a website with online booking' END
         || ' for you. Open to a short chat?'
    END AS body
  FROM picked p LEFT JOIN c t ON t.id = p.template_id)
SELECT id AS lead_id, rank, recipient, template_id, body FROM rendered
