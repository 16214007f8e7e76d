-- The checks of whole accounts.
-- Uses: consistency_findings
SELECT * FROM consistency_findings WHERE category = 'cardinality'
