-- Named niche businesses within 6 km of each place centre, as raw map leads.
WITH places AS (
  SELECT id, tags['name'] AS name, lat, lon FROM map_elements
  WHERE type = 'node' AND tags['place'] IN ('city', 'town', 'village') AND tags['name'] IS NOT NULL),
centres AS (
  SELECT name AS city, lat AS clat, lon AS clon FROM places
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY id, lat NULLS FIRST, lon NULLS FIRST) = 1),
pos AS (
  SELECT DISTINCT type, id, CASE WHEN type = 'node' THEN lat ELSE center.lat END AS plat,
         CASE WHEN type = 'node' THEN lon ELSE center.lon END AS plon
  FROM map_elements WHERE type IN ('node', 'way')),
near AS (
  SELECT DISTINCT c.city, p.type, p.id FROM pos p, centres c
  WHERE p.plat IS NOT NULL AND p.plon IS NOT NULL
    AND 2 * 6371000.0 * asin(least(1.0, sqrt(pow(sin((radians(c.clat) - radians(p.plat)) / 2), 2)
        + cos(radians(p.plat)) * cos(radians(c.clat)) * pow(sin((radians(c.clon) - radians(p.plon)) / 2), 2)))) <= 6000),
niches AS (
  SELECT DISTINCT e.type, e.id, n.niche
  FROM (SELECT type, id, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM map_elements) e
  JOIN niche_tags n ON n.tag_key = e.k AND n.tag_value = e.v),
best AS (
  SELECT type, id, tags FROM map_elements
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY cardinality(tags) DESC, list_sort(map_entries(tags))) = 1),
prof AS (
  SELECT type, id, tags['name'] AS name,
    coalesce(nullif(tags['phone'], ''), nullif(tags['contact:phone'], ''), nullif(tags['mobile'], ''), nullif(tags['contact:mobile'], '')) AS phone,
    coalesce(nullif(tags['website'], ''), nullif(tags['contact:website'], ''), nullif(tags['url'], '')) AS website,
    coalesce(nullif(tags['email'], ''), nullif(tags['contact:email'], '')) AS email,
    nullif(concat_ws(', ', nullif(tags['addr:street'], ''),
                     coalesce(nullif(tags['addr:city'], ''), nullif(tags['addr:suburb'], ''))), '') AS notes
  FROM best WHERE tags['name'] IS NOT NULL AND tags['name'] <> ''),
dig AS (
  SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d FROM prof),
nat AS (
  SELECT *, CASE WHEN starts_with(d, '0') THEN '92' || substr(d, 2) ELSE d END AS n FROM dig)
SELECT 'osm' AS source, ni.niche AS category, p.name, nr.city, p.phone,
       nullif(CASE WHEN length(p.n) = 10 AND NOT starts_with(p.n, '92') THEN '92' || p.n ELSE p.n END, '') AS whatsapp,
       p.email, p.website, CAST(NULL AS VARCHAR) AS job_url, p.notes,
       (p.phone IS NOT NULL OR p.email IS NOT NULL OR p.website IS NOT NULL) AS contactable, nr.type, nr.id
FROM near nr JOIN niches ni ON ni.type = nr.type AND ni.id = nr.id JOIN nat p ON p.type = nr.type AND p.id = nr.id
