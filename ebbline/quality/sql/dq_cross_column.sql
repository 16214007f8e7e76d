-- The checks for columns that contradict each other.
-- Uses: consistency_findings
SELECT * FROM consistency_findings WHERE category = 'cross_column'
