-- Compliance score by account status, with empty cells, totals and row percentages.
WITH known AS (
    SELECT score_kyc, account_status, 1 AS n
    FROM account_events
    WHERE score_kyc IS NOT NULL AND account_status IS NOT NULL
),
empty_cells AS (
    SELECT score_kyc, unnest((SELECT list(DISTINCT account_status) FROM known)), 0
    FROM (SELECT DISTINCT score_kyc FROM known)
),
cells AS (
    SELECT score_kyc, account_status, coalesce(sum(n), 0)::BIGINT AS row_count
    FROM (FROM known UNION ALL FROM empty_cells)
    GROUP BY CUBE (score_kyc, account_status)
)
SELECT *, 100 * row_count / nullif(max(row_count) OVER (PARTITION BY score_kyc), 0) AS row_pct FROM cells
