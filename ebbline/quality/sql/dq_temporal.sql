-- The checks for impossible dates.
-- Uses: consistency_findings
SELECT * FROM consistency_findings WHERE category = 'temporal'
