-- The key of each closure reason in use.
-- Uses: clean_events
SELECT
    printf('CLO_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY min(row_no))) AS closure_key,
    closure_reason
FROM clean_events
WHERE closure_reason IS NOT NULL
GROUP BY closure_reason
