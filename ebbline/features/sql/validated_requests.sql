-- Each scoring request once, marked valid or not.
SELECT DISTINCT
    *,
    coalesce(
        age BETWEEN 18 AND 100
            AND nb_produits BETWEEN 0 AND 50
            AND isfinite(fixedrate_mean)
            AND isfinite(amount_total)
            AND (salary_unknown OR isfinite(salary) AND salary >= 0),
        false
    ) AS valid
FROM scoring_requests
