-- Clients in 30 equal age bins.
-- Uses: client_features
WITH aged AS (
    SELECT churn, age, min(age) OVER () AS youngest, max(age) OVER () - youngest AS span
    FROM client_features
    WHERE age IS NOT NULL
),
binned AS (SELECT *, if(span = 0, 0, least(30 * (age - youngest) // span, 29)) AS bin FROM aged)
SELECT
    bin, churn, youngest + bin * span / 30 AS age_from, youngest + (bin + 1) * span / 30 AS age_to, count(*) AS clients
FROM binned
GROUP BY ALL
