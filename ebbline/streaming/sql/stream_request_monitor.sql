-- The hourly figures of the scoring form once every request has arrived.
-- Uses: validated_requests
SELECT
    date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour_start,
    count(*) AS requests,
    count(*) FILTER (NOT valid) AS invalid,
    count(*) FILTER (salary_unknown) AS salary_unknown,
    avg(age) FILTER (valid) AS mean_age
FROM validated_requests
GROUP BY hour_start
