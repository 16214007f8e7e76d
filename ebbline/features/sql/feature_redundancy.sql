-- The gap between each client's contracts and accounts.
-- Uses: client_features
SELECT
    count(*) AS clients,
    avg((gap = 0)::INTEGER) AS equal_share,
    avg(gap) AS mean,
    stddev_samp(gap) AS std,
    min(gap) AS min,
    quantile_cont(gap, 0.25) AS q25,
    median(gap) AS median,
    quantile_cont(gap, 0.75) AS q75,
    max(gap) AS max
FROM (SELECT (nb_produits - nb_comptes)::DOUBLE AS gap FROM client_features)
