-- The codes in use that their code table lacks.
-- Uses: typed_events, closure_reason_classes
WITH listed (field, code) AS (
    SELECT 'industry', regexp_replace(industry_code, '\.0$', '') FROM industry_codes
    UNION SELECT 'account_category', regexp_replace(category_id, '\.0$', '') FROM category_codes
    UNION SELECT 'currency', currency_code FROM currency_codes
    UNION SELECT 'closure_reason', closure_code FROM closure_reason_classes
),
used AS (FROM typed_events UNPIVOT (code FOR field IN (industry, account_category, currency, closure_reason)))
SELECT field, code, count(*) AS events, count(DISTINCT customer_no) AS clients
FROM used ANTI JOIN listed USING (field, code)
WHERE code NOT IN ('INCONNU', 'INCONNUE', 'NON_FERME')
GROUP BY ALL
