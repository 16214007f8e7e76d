-- Every event's risk score and category.
-- Uses: scored_events
SELECT row_no, customer_no, account_no, risk_score, risk_category, churn FROM scored_events
