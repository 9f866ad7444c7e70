-- Stored phones in messaging form with country code 92.
WITH d AS (SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM leads WHERE phone IS NOT NULL),
n AS (SELECT id, phone, CASE WHEN starts_with(digits, '0') THEN '92' || substr(digits, 2) ELSE digits END AS nat FROM d)
SELECT id, phone,
       nullif(CASE WHEN length(nat) = 10 AND NOT starts_with(nat, '92') THEN '92' || nat ELSE nat END, '') AS wa_number
FROM n
