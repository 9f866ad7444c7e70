-- Addresses in each distinct page, first occurrences in order, minus ignored hosting domains.
WITH pages AS (SELECT DISTINCT url, html, fetched_at FROM site_pages),
found AS (
  SELECT url, fetched_at, html, unnest(m) AS email, unnest(range(len(m))) AS i
  FROM (SELECT url, fetched_at, html,
               regexp_extract_all(html, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS m FROM pages)),
firsts AS (
  SELECT * FROM found
  QUALIFY row_number() OVER (PARTITION BY url, fetched_at, html, email ORDER BY i) = 1),
kept AS (
  SELECT * FROM firsts
  WHERE NOT (lower(email) LIKE '%example.com' OR lower(email) LIKE '%sentry.io'
             OR lower(email) LIKE '%wixpress.com' OR lower(email) LIKE '%godaddy.com'))
SELECT url, fetched_at, CAST(row_number() OVER (PARTITION BY url, fetched_at, html ORDER BY i) - 1 AS INTEGER) AS pos, email
FROM kept
