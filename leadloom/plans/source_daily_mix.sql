WITH counts AS (SELECT CAST(created_at AS DATE) AS day, source, count(*) AS leads FROM leads GROUP BY 1, 2)
SELECT day, source, leads, leads / CAST(sum(leads) OVER (PARTITION BY day) AS DOUBLE) AS share FROM counts
