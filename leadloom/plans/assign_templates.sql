-- One WhatsApp template per lead from its pool, picked by md5('2026-08-31:<id>').
WITH c AS (SELECT id, category FROM message_templates WHERE channel = 'whatsapp'),
cat AS (SELECT category, list_sort(list(id)) AS pool FROM c WHERE category IS NOT NULL GROUP BY category),
gen AS (SELECT list_sort(list(id)) AS pool FROM c WHERE category IS NULL),
alls AS (SELECT list_sort(list(id)) AS pool FROM c),
p AS (
  SELECT l.id,
    CASE WHEN l.category IS NOT NULL AND l.category <> ''
         THEN coalesce(cat.pool, CASE WHEN len(gen.pool) > 0 THEN gen.pool END)
         ELSE coalesce(CASE WHEN len(gen.pool) > 0 THEN gen.pool END, CASE WHEN len(alls.pool) > 0 THEN alls.pool END)
    END AS pool
  FROM leads l LEFT JOIN cat ON cat.category = l.category, gen, alls)
SELECT id, CASE WHEN len(pool) > 0 THEN
  pool[CAST((CAST(('0x' || substr(md5('2026-08-31:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) % len(pool)) AS BIGINT) + 1]
  END AS template_id
FROM p
