-- The closure sheet with its codes, masked descriptions and classes.
-- Uses: closure_keywords
WITH masked AS (
    SELECT
        recid,
        'BANK.' || nullif(regexp_extract(recid, 'REASON\.[0-9]+$'), '') AS closure_code,
        array_to_string([
            if(upper(piece) = 'KZQ', 'BANK', piece)
            FOR piece IN regexp_extract_all(description, '(?s)[\p{L}\p{N}_]+|.')
        ], '') AS description
    FROM closure_reasons
)
SELECT *, (SELECT bool_and(voluntary) FROM closure_keywords WHERE contains(lower(description), keyword)) AS is_voluntary
FROM masked
