-- Non-admin riders per trust band with the rounded mean score.
SELECT CASE WHEN trust_score >= 85 THEN 'Elite (85-100)' WHEN trust_score >= 65 THEN 'Trusted (65-84)'
            WHEN trust_score >= 45 THEN 'Good (45-64)' WHEN trust_score >= 25 THEN 'Building (25-44)' ELSE 'New (0-24)' END AS trust_band,
       count(*) AS rider_count, CAST(round(avg(trust_score)) AS BIGINT) AS avg_score
FROM riders WHERE phone <> '9999999999' GROUP BY 1
