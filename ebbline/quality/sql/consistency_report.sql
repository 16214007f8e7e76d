-- The checks summed up per category and overall.
-- Uses: consistency_findings
SELECT
    coalesce(f.category, 'all') AS category,
    count(*)::INTEGER AS checks,
    count_if(anomalies = 0)::INTEGER AS passed,
    count_if(anomalies > 0)::INTEGER AS failed,
    count_if(status = 'BLOQUANT')::INTEGER AS blocking,
    sum(anomalies)::BIGINT AS anomalies,
    first(check_name ORDER BY anomalies DESC, check_name) FILTER (anomalies > 0) AS worst_check
FROM consistency_findings f
GROUP BY ROLLUP (f.category)
