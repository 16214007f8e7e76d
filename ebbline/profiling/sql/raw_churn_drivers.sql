-- The share of closed rows per value of five raw fields.
-- Uses: parsed_rows
SELECT
    column_name,
    item,
    count(*) AS row_count,
    count(account_no) AS with_account,
    count(*) FILTER (account_status = 'Closed') AS closed,
    100 * closed / row_count AS closed_pct
FROM (SELECT *, year(acct_opening_date)::VARCHAR AS opening_year FROM parsed_rows)
UNPIVOT INCLUDE NULLS (item FOR column_name IN (marital_status, nature_client, score_kyc, industry, opening_year))
GROUP BY column_name, item
QUALIFY column_name != 'industry'
    OR row_number() OVER (PARTITION BY column_name ORDER BY closed_pct DESC, item NULLS LAST) <= 50
