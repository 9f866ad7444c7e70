-- The first 15 hits of each query over its first three chained pages.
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
hits AS (
  SELECT query, offs, unnest(range(len(results))) AS i, unnest(results) AS h FROM taken WHERE run_ok = 1)
SELECT query, CAST(offs + i AS INTEGER) AS rank, h.place_id, h.name, h.formatted_address
FROM hits WHERE offs + i < 15
