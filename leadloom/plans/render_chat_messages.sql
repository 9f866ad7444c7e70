-- Chat message of every lead with a whatsapp, from its assigned template or the fallback text.
WITH chat_leads AS (SELECT id, name, city, category, source, whatsapp FROM leads WHERE whatsapp IS NOT NULL AND whatsapp <> ''),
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
SELECT id, template_id, recipient, body FROM rendered
