-- WhatsApp templates, defaults first, then newest.
SELECT CAST(row_number() OVER (ORDER BY coalesce(is_default, false) DESC, created_at DESC, id DESC) - 1 AS INTEGER) AS rank,
       id, channel, category, subject, message, html_message, is_default, created_at
FROM message_templates WHERE channel = 'whatsapp'
