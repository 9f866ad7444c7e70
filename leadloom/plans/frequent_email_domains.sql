-- Email domains with at least 1% of counted emails.
WITH e AS (SELECT lower(regexp_replace(split_part(email, '@', -1), '^\s+|\s+$', '', 'g')) AS domain
           FROM leads WHERE email IS NOT NULL AND email <> '' AND contains(email, '@'))
SELECT domain, count(*) / (SELECT count(*) FROM e) AS share FROM e GROUP BY domain
HAVING count(*) / (SELECT count(*) FROM e) >= 0.01
