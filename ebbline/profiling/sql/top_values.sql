-- The ten most frequent values of the key categorical fields.
-- Uses: parsed_rows
SELECT
    column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INTEGER AS position,
    value,
    count(*) AS row_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct
FROM parsed_rows UNPIVOT (value FOR column_name IN (
    account_status, marital_status, nature_client, account_type_desc, product_status, industry, partyclass
))
GROUP BY column_name, value
QUALIFY position <= 10
