-- uses: booking_typed, search_typed
SELECT DISTINCT booking_id, request_id, s.created_at AS searched_at, b.created_at AS booked_at
FROM booking_typed b JOIN search_typed s USING (request_id)
WHERE b.quality_reason IS NULL AND s.quality_reason IS NULL AND booking_id IS NOT NULL
    AND b.created_at BETWEEN s.created_at AND s.created_at + INTERVAL 24 HOURS
