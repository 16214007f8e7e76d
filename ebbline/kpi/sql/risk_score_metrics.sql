-- The risk score as a churn predictor at each threshold.
-- Uses: scored_events
WITH tallies AS (SELECT risk_score, churn, count(*) AS n FROM scored_events GROUP BY ALL),
confusion AS (
    SELECT
        threshold::INTEGER AS threshold,
        sum(if(risk_score >= threshold AND churn = 1, n, 0))::BIGINT AS tp,
        sum(if(risk_score >= threshold AND churn = 0, n, 0))::BIGINT AS fp,
        sum(if(risk_score < threshold AND churn = 1, n, 0))::BIGINT AS fn,
        sum(if(risk_score < threshold AND churn = 0, n, 0))::BIGINT AS tn
    FROM range(14) thresholds (threshold) LEFT JOIN tallies ON true
    GROUP BY ALL
)
SELECT
    *,
    (tp + tn) / greatest(tp + fp + fn + tn, 1) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    fp / greatest(fp + tn, 1) AS fpr,
    (
        SELECT sum(gone.n * kept.n * (1 + sign(gone.risk_score - kept.risk_score))) / sum(2 * gone.n * kept.n)
        FROM tallies gone JOIN tallies kept ON gone.churn = kept.churn + 1
    ) AS auc
FROM confusion
