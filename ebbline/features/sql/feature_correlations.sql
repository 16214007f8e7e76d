-- The Pearson correlation of every ordered pair of numeric client columns.
-- Uses: client_features
WITH features AS (
    SELECT ['salary', 'amount_total', 'fixedrate_mean', 'nb_produits', 'nb_comptes', 'age', 'churn'] AS names
),
cells AS (SELECT feature_a, unnest(names) AS feature_b FROM (SELECT names, unnest(names) AS feature_a FROM features)),
known AS (
    SELECT customer_no, feature, value
    FROM client_features
    UNPIVOT (value FOR feature IN (salary, amount_total, fixedrate_mean, nb_produits, nb_comptes, age, churn))
),
paired AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM known a JOIN known b USING (customer_no)
)
SELECT
    feature_a,
    feature_b,
    count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM cells LEFT JOIN paired USING (feature_a, feature_b)
GROUP BY ALL
