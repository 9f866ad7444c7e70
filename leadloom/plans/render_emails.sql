-- Outreach email of every lead with an email.
SELECT id, email AS recipient,
  'Quick idea for ' || CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE 'there' END AS subject,
  'Hello,' || chr(10) || chr(10) || 'I came across "' || CASE WHEN name IS NOT NULL AND name <> '' THEN name ELSE 'there' END || '"'
  || CASE WHEN city IS NOT NULL AND city <> '' THEN ' in ' || city ELSE '' END
  || ' and have an idea about '
  || CASE WHEN source = 'upwork' THEN 'web and automation development' ELSE 'a modern website with online booking' END
  || '.' || chr(10) || chr(10) || 'Would a short call suit you?' || chr(10) AS body
FROM leads WHERE email IS NOT NULL AND email <> ''
