-- The 10,000 newest leads as text, in file order.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS row_no,
       CAST(id AS VARCHAR) AS id, coalesce(name, '') AS name, coalesce(source, '') AS source,
       coalesce(category, '') AS category, coalesce(city, '') AS city, coalesce(phone, '') AS phone,
       coalesce(whatsapp, '') AS whatsapp, coalesce(email, '') AS email, coalesce(website, '') AS website,
       coalesce(status, '') AS status, coalesce(priority, '') AS priority, coalesce(notes, '') AS notes,
       coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_at
FROM leads QUALIFY row_no <= 10000
