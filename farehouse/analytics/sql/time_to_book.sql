-- uses: booking_clean, search_clean
SELECT
    environment, count(*) AS bookings, count(*) FILTER (wait < 0) AS negative_waits,
    count(*) FILTER (wait BETWEEN 0 AND 3600) AS within_hour,
    quantile_disc(wait, 0.5) FILTER (wait >= 0) AS median_seconds,
    quantile_disc(wait, 0.9) FILTER (wait >= 0) AS p90_seconds
FROM (
    SELECT environment, (epoch_us(b.created_at) - epoch_us(s.created_at)) / 1e6 AS wait
    FROM booking_clean b JOIN search_clean s USING (request_id)
)
WHERE wait IS NOT NULL GROUP BY environment
