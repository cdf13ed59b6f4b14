-- uses: user_bookings
SELECT
    booking_id, b.user_id, count(s.created_at) AS touches, min(s.created_at) AS first_touch_at,
    first(environment ORDER BY s.created_at, s.request_id NULLS FIRST) AS first_environment,
    last(environment ORDER BY s.created_at, s.request_id NULLS FIRST) AS last_environment
FROM user_bookings b
LEFT JOIN search_clean s
    ON s.user_id = b.user_id AND s.created_at BETWEEN b.created_at - INTERVAL 168 HOURS AND b.created_at
WHERE b.created_at IS NOT NULL GROUP BY ALL
