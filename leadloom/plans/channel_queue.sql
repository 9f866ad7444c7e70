-- The 20 oldest new contactable leads with a whatsapp.
SELECT CAST(row_number() OVER (ORDER BY created_at, id) - 1 AS INTEGER) AS rank, id, name, category, city, source,
       whatsapp, email, created_at
FROM leads WHERE contactable AND status = 'new' AND whatsapp IS NOT NULL AND whatsapp <> ''
QUALIFY rank < 20
