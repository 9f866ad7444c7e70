-- Jobs of the list embedded in each page: the first ten elements of a valid array; an empty array gives a marker row.
WITH m AS (
  SELECT pos, keyword, regexp_extract(html, '"jobs"\s*:\s*(\[[\s\S]*?\])\s*,\s*"totalCount"', 1) AS arr FROM job_pages),
v AS (
  SELECT pos, keyword, CAST(arr AS JSON) AS arr FROM m
  WHERE arr <> '' AND json_valid(arr) AND json_type(CASE WHEN json_valid(arr) THEN arr END) = 'ARRAY'),
items AS (
  SELECT pos, keyword, i, json_extract(arr, '$[' || i || ']') AS job
  FROM (SELECT pos, keyword, arr, unnest(range(CAST(least(10, json_array_length(arr)) AS BIGINT))) AS i FROM v)),
rows AS (
  SELECT pos, keyword, CAST(i AS INTEGER) AS item,
    CASE WHEN json_type(job, '$.title') = 'VARCHAR' AND json_extract_string(job, '$.title') <> ''
         THEN json_extract_string(job, '$.title') ELSE 'Upwork Job' END AS name,
    CASE WHEN json_extract_string(job, '$.ciphertext') IS NOT NULL AND json_extract_string(job, '$.ciphertext') <> ''
         THEN 'https://www.upwork.com/jobs/~' || json_extract_string(job, '$.ciphertext') END AS job_url,
    substring(coalesce(json_extract_string(job, '$.description'), ''), 1, 400) AS notes
  FROM items WHERE json_type(job) <> 'NULL')
SELECT * FROM rows
UNION ALL
SELECT pos, keyword, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM v WHERE json_array_length(arr) = 0
