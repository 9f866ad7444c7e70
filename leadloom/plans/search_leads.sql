-- The 200 newest leads.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) - 1 AS INTEGER) AS rank, id, source, category, name,
       city, phone, whatsapp, email, website, job_url, notes, status, contactable, priority, follow_up_date, score,
       created_at, contacted_at
FROM leads QUALIFY rank < 200
