-- Elements with every niche whose exact tag pair they carry.
SELECT DISTINCT e.type, e.id, n.niche
FROM (SELECT type, id, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM map_elements) e
JOIN niche_tags n ON n.tag_key = e.k AND n.tag_value = e.v
