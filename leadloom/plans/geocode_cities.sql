-- Centre of each place name: the lowest-id place node with that name; cities listed by name.
WITH places AS (
  SELECT id, tags['name'] AS name, lat, lon FROM map_elements
  WHERE type = 'node' AND tags['place'] IN ('city', 'town', 'village') AND tags['name'] IS NOT NULL),
cities AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS pos
           FROM (SELECT DISTINCT name AS city FROM places)),
firsts AS (SELECT name, lat, lon FROM places
           QUALIFY row_number() OVER (PARTITION BY name ORDER BY id, lat NULLS FIRST, lon NULLS FIRST) = 1)
SELECT c.city, c.pos, f.lat, f.lon FROM cities c JOIN firsts f ON f.name = c.city
