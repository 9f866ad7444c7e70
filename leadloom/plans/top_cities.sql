-- The ten most frequent present cities, ties by city.
SELECT CAST(row_number() OVER (ORDER BY count DESC, city) AS INTEGER) AS rank, city, count
FROM (SELECT city, count(*) AS count FROM leads WHERE city IS NOT NULL AND city <> '' GROUP BY city)
QUALIFY rank <= 10
