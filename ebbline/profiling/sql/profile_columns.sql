-- The gaps, cardinality and most frequent value of every raw field.
WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM account_events UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    GROUP BY ALL
),
gaps AS (
    FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (row_no))) AS "\0" FROM account_events)
    UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS filled,
    missing,
    100 * missing / nullif(filled + missing, 0) AS missing_pct,
    count(value) AS distinct_values,
    first(value ORDER BY n DESC, value) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM gaps LEFT JOIN counted USING (column_name)
GROUP BY column_name, missing
