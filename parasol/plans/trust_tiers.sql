-- Trust tier, discount, next tier, points needed and perks per rider.
WITH s AS (SELECT id AS user_id, CAST(coalesce(trust_score, 50) AS INTEGER) AS score FROM riders)
SELECT user_id, score,
  CASE WHEN score >= 85 THEN 'Elite' WHEN score >= 65 THEN 'Trusted' WHEN score >= 45 THEN 'Good' WHEN score >= 25 THEN 'Building' ELSE 'New' END AS tier,
  CAST(CASE WHEN score >= 85 THEN 20 WHEN score >= 65 THEN 12 WHEN score >= 45 THEN 6 WHEN score >= 25 THEN 2 ELSE 0 END AS INTEGER) AS discount_pct,
  CASE WHEN score >= 85 THEN NULL WHEN score >= 65 THEN 'Elite' WHEN score >= 45 THEN 'Trusted' WHEN score >= 25 THEN 'Good' ELSE 'Building' END AS next_tier,
  CAST(CASE WHEN score >= 85 THEN NULL WHEN score >= 65 THEN 85 - score WHEN score >= 45 THEN 65 - score WHEN score >= 25 THEN 45 - score ELSE 25 - score END AS INTEGER) AS points_needed,
  CAST(CASE WHEN score >= 85 THEN 10 WHEN score >= 65 THEN 6 WHEN score >= 45 THEN 3 WHEN score >= 25 THEN 1 ELSE 0 END AS INTEGER) AS perks
FROM s
