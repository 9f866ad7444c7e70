-- The ten most frequent present categories, ties by category.
SELECT CAST(row_number() OVER (ORDER BY count DESC, category) AS INTEGER) AS rank, category, count
FROM (SELECT category, count(*) AS count FROM leads WHERE category IS NOT NULL AND category <> '' GROUP BY category)
QUALIFY rank <= 10
