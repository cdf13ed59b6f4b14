-- uses: booking_clean, search_clean, provider_clean, airport_reference_clean
WITH mentions(kind, key_value, created_at, is_booking) AS (
    SELECT 'airport', unnest([origin, destination]), created_at, false FROM search_clean
    UNION ALL SELECT 'airport', unnest([origin, destination]), created_at, true FROM booking_clean
    UNION ALL SELECT 'provider', provider_id::VARCHAR, created_at, true FROM booking_clean
)
SELECT
    kind, key_value, count(*) FILTER (NOT is_booking) AS searches, count(*) FILTER (is_booking) AS bookings,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM mentions
WHERE key_value IS NOT NULL
    AND NOT EXISTS (FROM airport_reference_clean WHERE kind = 'airport' AND airport_code = key_value)
    AND NOT EXISTS (FROM provider_clean WHERE kind = 'provider' AND provider_id::VARCHAR = key_value)
GROUP BY ALL
