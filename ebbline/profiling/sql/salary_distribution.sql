-- Quantiles of the raw salary, and its outliers by the interquartile rule.
-- Uses: parsed_rows
WITH quantiles AS (
    SELECT
        count(salary) AS n,
        quantile_cont(salary, 0.01) AS p01, quantile_cont(salary, 0.05) AS p05, quantile_cont(salary, 0.10) AS p10,
        quantile_cont(salary, 0.25) AS p25, quantile_cont(salary, 0.50) AS p50, quantile_cont(salary, 0.75) AS p75,
        quantile_cont(salary, 0.90) AS p90, quantile_cont(salary, 0.95) AS p95, quantile_cont(salary, 0.99) AS p99,
        p25 - 1.5 * (p75 - p25) AS lower_bound,
        p75 + 1.5 * (p75 - p25) AS upper_bound
    FROM parsed_rows
),
counted AS (
    SELECT *, (SELECT count(*) FROM parsed_rows WHERE salary NOT BETWEEN lower_bound AND upper_bound) AS outliers
    FROM quantiles
)
SELECT *, 100 * outliers / nullif(n, 0) AS outlier_pct FROM counted
