-- Five candidate pages per lead with a website and no email.
WITH b AS (
  SELECT id, regexp_replace(
           CASE WHEN starts_with(t, 'http') THEN t ELSE 'https://' || t END, '/$', '') AS base
  FROM (SELECT id, regexp_replace(website, '^\s+|\s+$', '', 'g') AS t FROM leads
        WHERE website IS NOT NULL AND website <> '' AND (email IS NULL OR email = '')))
SELECT id, CAST(p.rank AS INTEGER) AS rank, base || p.path AS url
FROM b, (VALUES (0, ''), (1, '/contact'), (2, '/contact-us'), (3, '/about'), (4, '/about-us')) AS p(rank, path)
