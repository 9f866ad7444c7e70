-- Editable fields after each field's last edit.
WITH last AS (
  SELECT lead_id, field, value FROM lead_edits
  WHERE field IN ('status', 'priority', 'notes', 'follow_up_date')
  QUALIFY row_number() OVER (PARTITION BY lead_id, field ORDER BY seq DESC) = 1)
SELECT l.id,
  CASE WHEN st.lead_id IS NOT NULL THEN st.value ELSE l.status END AS status,
  CASE WHEN pr.lead_id IS NOT NULL THEN pr.value ELSE l.priority END AS priority,
  CASE WHEN nt.lead_id IS NOT NULL THEN nt.value ELSE l.notes END AS notes,
  CASE WHEN fu.lead_id IS NOT NULL THEN fu.value ELSE l.follow_up_date END AS follow_up_date
FROM leads l
LEFT JOIN last st ON st.lead_id = l.id AND st.field = 'status'
LEFT JOIN last pr ON pr.lead_id = l.id AND pr.field = 'priority'
LEFT JOIN last nt ON nt.lead_id = l.id AND nt.field = 'notes'
LEFT JOIN last fu ON fu.lead_id = l.id AND fu.field = 'follow_up_date'
