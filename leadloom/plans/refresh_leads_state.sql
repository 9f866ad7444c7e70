-- Leads after replaying edits and successful receipts in event-time order (receipts first at equal times).
WITH events AS (
  SELECT lead_id, field, value, edited_at AS t, 1 AS kind, seq AS n FROM lead_edits
  WHERE field IN ('status', 'priority', 'notes', 'follow_up_date')
  UNION ALL
  SELECT lead_id, 'status', 'contacted', sent_at, 0, receipt_id FROM delivery_receipts WHERE ok),
last AS (
  SELECT lead_id, field, value FROM events
  QUALIFY row_number() OVER (PARTITION BY lead_id, field ORDER BY t DESC, kind DESC, n DESC) = 1),
sent AS (SELECT lead_id, max(sent_at) AS sent_at FROM delivery_receipts WHERE ok GROUP BY lead_id)
SELECT l.id,
  CASE WHEN st.lead_id IS NOT NULL THEN st.value ELSE l.status END AS status,
  CASE WHEN pr.lead_id IS NOT NULL THEN pr.value ELSE l.priority END AS priority,
  CASE WHEN nt.lead_id IS NOT NULL THEN nt.value ELSE l.notes END AS notes,
  CASE WHEN fu.lead_id IS NOT NULL THEN fu.value ELSE l.follow_up_date END AS follow_up_date,
  coalesce(s.sent_at, l.contacted_at) AS contacted_at
FROM leads l
LEFT JOIN last st ON st.lead_id = l.id AND st.field = 'status'
LEFT JOIN last pr ON pr.lead_id = l.id AND pr.field = 'priority'
LEFT JOIN last nt ON nt.lead_id = l.id AND nt.field = 'notes'
LEFT JOIN last fu ON fu.lead_id = l.id AND fu.field = 'follow_up_date'
LEFT JOIN sent s ON s.lead_id = l.id
