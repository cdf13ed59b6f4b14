-- uses: ranked_bookings
SELECT
    booking_id, row_number() OVER by_time AS version_number, updated_at AS valid_from,
    lead(updated_at) OVER by_time AS valid_to, lead(updated_at) OVER by_time IS NULL AS is_current,
    status_code, departure_date, currency, total, quality_reason
FROM (
    FROM ranked_bookings WHERE scope = 'first' AND booking_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY booking_id, updated_at)
)
WINDOW by_time AS (PARTITION BY booking_id ORDER BY updated_at)
