-- Every (place name, niche) pair, city-major, with its search text.
WITH cities AS (
  SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS city_pos
  FROM (SELECT DISTINCT tags['name'] AS city FROM map_elements
        WHERE type = 'node' AND tags['place'] IN ('city', 'town', 'village') AND tags['name'] IS NOT NULL)),
niches AS (
  SELECT niche, CAST(row_number() OVER (ORDER BY niche) - 1 AS INTEGER) AS niche_pos
  FROM (SELECT DISTINCT niche FROM niche_tags))
SELECT c.city, n.niche, replace(n.niche, '_', ' ') || ' in ' || c.city AS query, c.city_pos, n.niche_pos,
       CAST(c.city_pos AS BIGINT) * (SELECT count(*) FROM niches) + n.niche_pos AS ord
FROM cities c CROSS JOIN niches n
