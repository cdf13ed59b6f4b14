-- uses: user_bookings
SELECT
    booking_id, lag(booking_id) OVER trip AS previous_booking_id, user_id,
    (epoch_us(created_at) - epoch_us(lag(created_at) OVER trip)) / 1e6 AS gap_seconds
FROM user_bookings
WHERE booking_id IS NOT NULL AND created_at IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
WINDOW trip AS (PARTITION BY user_id, origin, destination, departure_date, return_date ORDER BY created_at, booking_id)
QUALIFY gap_seconds <= 86400
