-- uses: delivered_bookings
-- Booking versions ranked within each scope: one delivery, both together, or those known on 1 March.
SELECT *, row_number() OVER (
    PARTITION BY scope, booking_id
    ORDER BY updated_at DESC, created_at DESC, request_id DESC, provider_id DESC, origin DESC, destination DESC,
        departure_date DESC, return_date DESC, direction_type DESC, direction_type_from_flag DESC,
        currency DESC, total DESC, is_one_way DESC, status_code DESC
) AS place
FROM (
    SELECT if(delivery = 1, 'first', 'next') AS scope, * EXCLUDE (delivery) FROM delivered_bookings
    UNION ALL SELECT 'both', * EXCLUDE (delivery) FROM delivered_bookings
    UNION ALL SELECT 'past', * EXCLUDE (delivery) FROM delivered_bookings
    WHERE delivery = 1 AND coalesce(updated_at, created_at) < TIMESTAMP '2026-03-01'
)
