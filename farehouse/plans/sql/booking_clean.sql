-- uses: ranked_bookings
SELECT * EXCLUDE (scope, broken, quality_reason, place)
FROM ranked_bookings WHERE scope = 'first' AND place = 1 AND quality_reason IS NULL
