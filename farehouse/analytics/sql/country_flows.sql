-- uses: booking_enriched
SELECT
    date_trunc('month', departure_date)::DATE AS departure_month, origin_country_code, destination_country_code,
    count(*) AS bookings, count(*) FILTER (direction_type = 'roundtrip') AS roundtrips,
    sum(greatest(passenger_adult, 0) + greatest(passenger_child, 0) + greatest(passenger_infant, 0))::BIGINT
        AS passengers
FROM (SELECT DISTINCT ON (booking_id, origin_country_code, destination_country_code) * FROM booking_enriched)
GROUP BY ALL
