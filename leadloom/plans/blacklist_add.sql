-- Opt-out requests in id order, each accepted unless an earlier accepted one holds its phone or email.
WITH RECURSIVE req AS (
  SELECT row_number() OVER (ORDER BY id) AS n, id, nullif(phone, '') AS phone, nullif(email, '') AS email,
         reason, created_at
  FROM blacklist),
walk AS (
  SELECT CAST(0 AS BIGINT) AS n, CAST([] AS VARCHAR[]) AS phones, CAST([] AS VARCHAR[]) AS emails,
         CAST(NULL AS BIGINT) AS id, false AS accepted
  UNION ALL
  SELECT r.n,
         CASE WHEN a.ok AND r.phone IS NOT NULL THEN list_append(w.phones, r.phone) ELSE w.phones END,
         CASE WHEN a.ok AND r.email IS NOT NULL THEN list_append(w.emails, r.email) ELSE w.emails END,
         r.id, a.ok
  FROM walk w JOIN req r ON r.n = w.n + 1,
       LATERAL (SELECT (r.phone IS NULL OR NOT list_contains(w.phones, r.phone))
                   AND (r.email IS NULL OR NOT list_contains(w.emails, r.email)) AS ok) a),
decided AS (SELECT req.*, walk.accepted FROM req JOIN walk ON walk.n = req.n)
SELECT id, accepted, phone, email FROM decided
