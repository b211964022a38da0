-- Claims each flag was raised on, and how many of them investigations confirmed as fraud.
WITH checks AS (
  SELECT claim_id, flags FROM fraud_logs
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND claim_id IS NOT NULL
), verdicts AS (
  SELECT claim_id, bool_or(confirmed_fraud) AS fraud FROM claim_reviews
  WHERE reviewed_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND confirmed_fraud IS NOT NULL GROUP BY claim_id
), raised AS (
  SELECT DISTINCT claim_id, f.type AS flag_type FROM (SELECT claim_id, unnest(flags) AS f FROM checks) WHERE f.type IS NOT NULL
), known AS (
  SELECT count(*) AS n FROM verdicts WHERE fraud AND claim_id IN (SELECT claim_id FROM checks)
)
SELECT flag_type, count(*) AS claims, count(fraud) AS investigated, count(*) FILTER (WHERE fraud) AS confirmed,
       count(*) FILTER (WHERE fraud) / nullif(count(fraud), 0) AS precision,
       count(*) FILTER (WHERE fraud) / nullif((SELECT n FROM known), 0) AS recall
FROM raised LEFT JOIN verdicts USING (claim_id) GROUP BY flag_type
