-- uses: ranked_bookings
SELECT * EXCLUDE (scope, broken, place), place AS version_rank FROM ranked_bookings WHERE scope = 'first'
