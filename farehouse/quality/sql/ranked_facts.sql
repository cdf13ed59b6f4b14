-- uses: ranked_bookings, ranked_searches
-- What bookings and searches have in common.
SELECT
    'booking' AS dataset, booking_id AS key_value, total AS amount, updated_at AS version_at,
    scope, place, broken, quality_reason, origin, destination, direction_type, return_date, created_at
FROM ranked_bookings
UNION ALL
SELECT
    'search', request_id, cheapest_price, created_at,
    scope, place, broken, quality_reason, origin, destination, direction_type, return_date, created_at
FROM ranked_searches
