-- The raw rows by their number of missing fields.
SELECT
    (34 - list_count([*COLUMNS(* EXCLUDE (row_no))]))::INTEGER AS missing_fields,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM account_events
GROUP BY 1
