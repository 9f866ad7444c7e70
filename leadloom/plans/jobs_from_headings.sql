-- Job links after <h2> headings: titles of 11 to 199 characters, the first ten per page.
WITH m AS (
  SELECT pos, keyword,
    regexp_extract_all(html, '(?i)<h2[^>]*>[\s\S]*?<a[^>]*href="([^"]*jobs[^"]*)"[^>]*>([\s\S]*?)</a>', 1) AS hrefs,
    regexp_extract_all(html, '(?i)<h2[^>]*>[\s\S]*?<a[^>]*href="([^"]*jobs[^"]*)"[^>]*>([\s\S]*?)</a>', 2) AS texts
  FROM job_pages),
each AS (
  SELECT pos, keyword, unnest(hrefs) AS h, unnest(texts) AS t, unnest(range(len(hrefs))) AS i FROM m),
titled AS (
  SELECT pos, keyword, h, i, regexp_replace(regexp_replace(t, '<[^>]+>', '', 'g'), '^\s+|\s+$', '', 'g') AS title
  FROM each),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY pos ORDER BY i) - 1 AS item FROM titled
  WHERE length(title) > 10 AND length(title) < 200)
SELECT pos, keyword, CAST(item AS INTEGER) AS item, title AS name,
       CASE WHEN starts_with(h, 'http') THEN h ELSE 'https://www.upwork.com' || h END AS job_url,
       'Search: ' || keyword AS notes
FROM kept WHERE item < 10
