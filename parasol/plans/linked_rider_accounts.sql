-- Riders linked by phone, e-mail or payment id, with the live policies and payouts of their group.
WITH RECURSIVE people AS (
  SELECT DISTINCT id, phone, email, upi_id FROM riders
  WHERE created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' AND phone IS DISTINCT FROM '9999999999'
), held AS (
  SELECT id, 'phone' AS kind, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS contact FROM people
  UNION SELECT id, 'email', lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM people
  UNION SELECT id, 'upi', lower(regexp_replace(upi_id, '^\s+|\s+$', '', 'g')) FROM people
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM held a JOIN held b USING (kind, contact) WHERE contact <> '' AND a.id <> b.id
), reach AS (
  SELECT a AS user_id, a AS other FROM links UNION SELECT r.user_id, l.b FROM reach r JOIN links l ON l.a = r.other
), members AS (
  SELECT user_id, min(other) AS group_id FROM reach GROUP BY user_id
), live AS (
  SELECT user_id, count(*) AS n FROM policies
  WHERE status = 'active' AND end_date >= DATE '2024-02-12' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY user_id
), paid AS (
  SELECT user_id, sum(amount) AS amount FROM payouts
  WHERE status = 'completed' AND created_at <= TIMESTAMPTZ '2024-02-12 06:00:00+00' GROUP BY user_id
)
SELECT user_id, group_id, count(*) OVER g AS accounts, CAST(coalesce(sum(live.n) OVER g, 0) AS BIGINT) AS live_policies,
       CAST(coalesce(sum(paid.amount) OVER g, 0) AS DECIMAL(20,2)) AS paid_amount
FROM members LEFT JOIN live USING (user_id) LEFT JOIN paid USING (user_id) WINDOW g AS (PARTITION BY group_id)
