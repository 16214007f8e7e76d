-- The checks for nulls and for values outside their lists.
-- Uses: consistency_findings
SELECT * FROM consistency_findings WHERE category IN ('completeness', 'domain')
