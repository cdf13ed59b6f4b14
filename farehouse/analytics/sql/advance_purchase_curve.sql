-- uses: fare_quotes, booking_clean
SELECT
    price_currency, direction_type_expected, (departure_date - created_at::DATE) // 7 AS lead_weeks, count(*) AS quotes,
    count(*) FILTER (request_id IN (SELECT request_id FROM booking_clean)) AS booked_quotes,
    count(*) FILTER (request_id IN (SELECT request_id FROM booking_clean)) / count(*) AS conversion,
    quantile_disc(cheapest_price, 0.5) AS median_price
FROM fare_quotes WHERE departure_date >= created_at::DATE GROUP BY ALL
