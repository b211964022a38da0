-- Non-admin riders at high, medium and low trust risk and the rounded platform mean.
SELECT count(*) FILTER (WHERE trust_score < 25) AS high_risk_riders,
       count(*) FILTER (WHERE trust_score >= 25 AND trust_score <= 44) AS medium_risk_riders,
       count(*) FILTER (WHERE trust_score >= 45) AS low_risk_riders,
       CAST(round(avg(trust_score)) AS BIGINT) AS platform_avg_trust
FROM riders WHERE phone <> '9999999999'
