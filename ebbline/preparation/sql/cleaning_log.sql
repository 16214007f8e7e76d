-- Where the extract's rows went, and how often the riskier rules fired.
-- Uses: typed_events
WITH distinct_rows AS (SELECT DISTINCT * EXCLUDE (row_no) FROM account_events),
counts AS (
    SELECT
        (SELECT count(*) FROM account_events) AS rows_read,
        (SELECT count(*) FROM account_events) - (SELECT count(*) FROM distinct_rows) AS repeats_removed,
        (SELECT count(*) FROM distinct_rows WHERE account_no IS NULL) AS no_account_removed,
        count(*) AS events,
        count(*) - count(score_kyc) AS score_kyc_filled,
        count(*) - count(currency) AS currency_filled,
        count(*) - count(nationality) AS nationality_filled,
        count(*) - count(residence) AS residence_filled,
        count(*) - count(nature_client) AS nature_client_filled,
        count(*) - count(account_status) AS account_status_filled,
        count(written_close_date) FILTER (account_status IS NULL) AS null_status_with_close_date,
        count(*) FILTER (acct_opening_date > acct_close_date) AS opening_after_close,
        count(*) FILTER (startdate > maturitydate) AS start_after_maturity,
        count(*) FILTER (salary > (SELECT quantile_cont(salary, 0.999) FROM typed_events)) AS salary_outliers
    FROM typed_events
    JOIN (SELECT row_no, acct_close_date AS written_close_date FROM account_events) USING (row_no)
)
SELECT rule, affected FROM counts UNPIVOT (affected FOR rule IN (COLUMNS(*)))
