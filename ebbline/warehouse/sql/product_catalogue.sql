-- The distinct products, and the variety of their amounts.
-- Uses: clean_events
SELECT
    row_number() OVER (ORDER BY min(row_no)) AS product_id,
    product_line, product_group, product, count(*) AS events, count(DISTINCT amount) AS distinct_amounts
FROM clean_events
GROUP BY product_line, product_group, product
