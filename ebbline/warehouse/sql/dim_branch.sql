-- The branch dimension.
-- Uses: clean_events
SELECT
    printf('BRA_%0*d', length((count(*) OVER ())::VARCHAR), row_number() OVER (ORDER BY row_no)) AS branch_key,
    branch,
    branch AS branch_label,
    NULL::VARCHAR AS region,
    trim(lob, ' ') AS lob,
    trim(partyclass, ' ') AS partyclass
FROM clean_events
WHERE row_no IN (SELECT min(row_no) FROM clean_events WHERE branch IS NOT NULL GROUP BY branch)
