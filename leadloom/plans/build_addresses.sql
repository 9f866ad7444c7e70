-- One-line address per element from its representative row (most tags, then smallest sorted tags).
WITH best AS (
  SELECT type, id, tags FROM map_elements
  QUALIFY row_number() OVER (PARTITION BY type, id ORDER BY cardinality(tags) DESC, list_sort(map_entries(tags))) = 1)
SELECT type, id,
       nullif(concat_ws(', ', nullif(tags['addr:street'], ''),
                        coalesce(nullif(tags['addr:city'], ''), nullif(tags['addr:suburb'], ''))), '') AS address
FROM best
