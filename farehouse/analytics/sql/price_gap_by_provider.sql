-- uses: booking_clean, search_clean
SELECT
    provider_id, count(*) AS bookings, avg(ratio) AS mean_ratio,
    quantile_disc(ratio, 0.5) AS median_ratio, quantile_disc(ratio, 0.9) AS p90_ratio
FROM (
    SELECT
        provider_id, coalesce(passenger_adult, 0)::HUGEINT + coalesce(passenger_child, 0) AS seats,
        total / (seats * cheapest_price) AS ratio
    FROM booking_clean JOIN search_clean USING (request_id)
    WHERE currency = price_currency AND seats > 0
        AND isfinite(total) AND total > 0 AND isfinite(cheapest_price) AND cheapest_price > 0
)
GROUP BY provider_id
