-- (phone, email) pairs on more than one lead, most repeated first.
SELECT CAST(row_number() OVER (ORDER BY count DESC, phone NULLS FIRST, email NULLS FIRST) AS INTEGER) AS rank,
       phone, email, count
FROM (SELECT phone, email, count(*) AS count FROM leads
      WHERE phone IS NOT NULL OR email IS NOT NULL GROUP BY phone, email HAVING count(*) > 1)
QUALIFY rank <= 10
