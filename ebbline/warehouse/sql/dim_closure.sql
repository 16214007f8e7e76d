-- The closure dimension.
-- Uses: closure_keys, closure_keywords, closure_reason_classes
SELECT
    closure_key,
    closure_reason,
    CASE closure_reason
        WHEN 'NON_FERME' THEN 'Compte actif (pas de clôture)'
        WHEN 'INCONNUE' THEN 'Clôturé, motif non documenté dans le système source'
        ELSE coalesce(description, closure_reason)
    END AS closure_label,
    CASE closure_reason
        WHEN 'NON_FERME' THEN false
        WHEN 'INCONNUE' THEN NULL
        ELSE (
            SELECT bool_and(voluntary)
            FROM closure_keywords
            WHERE contains(lower(coalesce(description, closure_reason)), keyword)
        )
    END AS is_voluntary,
    'INCONNU' AS closure_category,
    if(closure_reason = 'NON_FERME', 'NON_APPLICABLE', 'INCONNU') AS churn_type
FROM closure_keys
LEFT JOIN closure_reason_classes ON closure_code = closure_reason
