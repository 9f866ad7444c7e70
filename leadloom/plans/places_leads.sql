-- Capped hits joined to their smallest details row, as raw place leads.
WITH best AS (
  SELECT query, page_no, next_page_token AS token, results FROM search_pages
  WHERE page_no >= 0 AND page_no < 3
  QUALIFY row_number() OVER (PARTITION BY query, page_no
                             ORDER BY fetched_at DESC, len(results) DESC, next_page_token DESC NULLS LAST) = 1),
walk AS (
  SELECT *, row_number() OVER (PARTITION BY query ORDER BY page_no) - 1 AS idx,
         lag(token) OVER (PARTITION BY query ORDER BY page_no) AS prev_token
  FROM best),
flags AS (
  SELECT *, CASE WHEN page_no = idx AND (page_no = 0 OR (prev_token IS NOT NULL AND prev_token <> '')) THEN 1 ELSE 0 END AS ok
  FROM walk),
taken AS (
  SELECT *, min(ok) OVER (PARTITION BY query ORDER BY page_no ROWS UNBOUNDED PRECEDING) AS run_ok,
         coalesce(sum(len(results)) OVER (PARTITION BY query ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offs
  FROM flags),
exploded AS (
  SELECT query, offs, unnest(range(len(results))) AS i, unnest(results) AS h FROM taken WHERE run_ok = 1),
hits AS (
  SELECT query, CAST(offs + i AS INTEGER) AS rank, h.place_id AS place_id, h.name AS name,
         h.formatted_address AS formatted_address
  FROM exploded WHERE offs + i < 15),
details AS (
  SELECT * FROM place_details
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY name NULLS FIRST, formatted_phone_number NULLS FIRST,
      international_phone_number NULLS FIRST, website NULLS FIRST, formatted_address NULLS FIRST) = 1),
joined AS (
  SELECT h.*, d.name AS d_name, d.formatted_phone_number AS d_fp, d.international_phone_number AS d_ip,
         d.website AS d_web, d.formatted_address AS d_addr
  FROM hits h LEFT JOIN details d ON d.place_id = h.place_id),
phoned AS (
  SELECT *, CASE WHEN d_ip IS NOT NULL AND d_ip <> '' THEN d_ip WHEN d_fp IS NOT NULL AND d_fp <> '' THEN d_fp END AS phone
  FROM joined),
digits AS (
  SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM phoned),
nat AS (
  SELECT *, CASE WHEN starts_with(d, '0') THEN '92' || substr(d, 2) ELSE d END AS n FROM digits)
SELECT 'google_maps' AS source,
       replace(regexp_extract(query, '^(.*) in (.*)$', 1), ' ', '_') AS category,
       CASE WHEN d_name IS NOT NULL AND d_name <> '' THEN d_name ELSE name END AS name,
       regexp_extract(query, '^(.*) in (.*)$', 2) AS city,
       phone,
       nullif(CASE WHEN length(n) = 10 AND NOT starts_with(n, '92') THEN '92' || n ELSE n END, '') AS whatsapp,
       CAST(NULL AS VARCHAR) AS email,
       CASE WHEN d_web IS NOT NULL AND d_web <> '' THEN d_web END AS website,
       CAST(NULL AS VARCHAR) AS job_url,
       CASE WHEN d_addr IS NOT NULL AND d_addr <> '' THEN d_addr ELSE formatted_address END AS notes,
       true AS contactable, query, rank
FROM nat
