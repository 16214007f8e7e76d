-- The mean risk score by segment and compliance score.
-- Uses: scored_events
SELECT
    partyclass,
    avg(risk_score) FILTER (score_kyc = 'LR') AS kyc_lr,
    avg(risk_score) FILTER (score_kyc = 'MR') AS kyc_mr,
    avg(risk_score) FILTER (score_kyc = 'H1') AS kyc_h1,
    avg(risk_score) FILTER (score_kyc = 'H2') AS kyc_h2,
    avg(risk_score) FILTER (score_kyc = 'H3') AS kyc_h3,
    avg(risk_score) AS kyc_all
FROM scored_events
GROUP BY ALL
