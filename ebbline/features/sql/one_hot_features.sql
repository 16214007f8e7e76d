-- The indicators that each client sets.
-- Uses: client_features
WITH held AS (
    SELECT customer_no, attribute, value
    FROM client_features
    UNPIVOT (value FOR attribute IN (marital_status, nature_client, partyclass, score_kyc, completed_file, lob))
),
kept AS (
    SELECT attribute, value
    FROM held
    GROUP BY attribute, value
    QUALIFY row_number() OVER (PARTITION BY attribute ORDER BY value) > 1
),
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY place, value) - 1)::INTEGER AS position
    FROM kept
    JOIN unnest(['marital_status', 'nature_client', 'partyclass', 'score_kyc', 'completed_file', 'lob'])
        WITH ORDINALITY attributes (attribute, place) USING (attribute)
)
SELECT
    customer_no,
    (SELECT count(*)::INTEGER FROM indicators) AS width,
    coalesce(list(attribute || '_' || value ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_names,
    coalesce(list(position ORDER BY position) FILTER (position IS NOT NULL), []) AS hot_positions
FROM held LEFT JOIN indicators USING (attribute, value)
GROUP BY customer_no
