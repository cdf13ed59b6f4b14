-- uses: user_bookings
FROM (
    SELECT user_id, origin, destination, departure_date, count(*) AS searches, min(created_at) AS first_at,
        max(created_at) AS last_at
    FROM search_clean WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND origin <> '' AND destination <> ''
    GROUP BY ALL
) intent
WHERE NOT EXISTS (
    FROM user_bookings b
    WHERE b.user_id = intent.user_id AND b.origin = intent.origin AND b.destination = intent.destination
        AND b.created_at BETWEEN first_at AND last_at + INTERVAL 24 HOURS
)
