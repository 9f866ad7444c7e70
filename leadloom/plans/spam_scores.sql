-- Junk likelihood of every lead from its email, number and name.
WITH s AS (
  SELECT id, name, email, phone, whatsapp,
         email IS NOT NULL AND email <> '' AS has_email,
         phone IS NOT NULL AND phone <> '' AS has_phone,
         whatsapp IS NOT NULL AND whatsapp <> '' AS has_wa
  FROM leads),
c AS (
  SELECT *, CASE WHEN has_phone THEN phone WHEN has_wa THEN whatsapp END AS num FROM s),
p AS (
  SELECT *, regexp_replace(num, '[^0-9]', '', 'g') AS d FROM c)
SELECT id, CAST(least(100,
    CASE WHEN has_email THEN
        (CASE WHEN lower(split_part(email, '@', 2)) IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'aol.com')
              AND email LIKE '%@%' THEN 10 ELSE 0 END)
      + (CASE WHEN regexp_matches(email, '[0-9]') THEN 15 ELSE 0 END)
      + (CASE WHEN contains(email, '+') THEN 20 ELSE 0 END)
      + (CASE WHEN contains(email, 'test') OR contains(email, 'demo') OR contains(email, 'spam') THEN 25 ELSE 0 END)
    ELSE 0 END
  + CASE WHEN num IS NOT NULL THEN
        (CASE WHEN length(d) < 8 OR length(d) > 15 THEN 15 ELSE 0 END)
      + (CASE WHEN regexp_matches(d, '00000|11111|22222|33333|44444|55555|66666|77777|88888|99999') THEN 20 ELSE 0 END)
    ELSE 0 END
  + CASE WHEN NOT has_email AND NOT has_phone AND NOT has_wa THEN 30 ELSE 0 END
  + CASE WHEN lower(name) IN ('test', 'demo', 'unknown', 'n/a') THEN 20 ELSE 0 END) AS INTEGER) AS spam_score
FROM p
