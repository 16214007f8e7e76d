-- The reporting events with their rule-based risk score.
-- Uses: reporting_events
SELECT
    *,
    coalesce(list_position(['MR', 'H1', 'H2', 'H3'], score_kyc), 0)
        + coalesce(MAP {'Retail': 1, 'Corporate Small': 1, 'Elite': 2, 'Corporate': 4}[partyclass], 0)
        + if(completed_file = 'YES', 0, 1)
        + coalesce(MAP {'LENDING': 2, 'DEPOSITS': 3}[product_line], 0) AS risk_score,
    CASE WHEN risk_score >= 7 THEN 'Risque Élevé' WHEN risk_score >= 4 THEN 'Risque Moyen' ELSE 'Risque Faible' END
        AS risk_category
FROM reporting_events
