-- uses: ranked_bookings
-- Without the time of rejection, which differs from run to run.
SELECT * EXCLUDE (scope, broken, quality_reason, place),
    if(place = 1, quality_reason, 'duplicate_not_latest') AS reject_reason
FROM ranked_bookings WHERE scope = 'first' AND (place > 1 OR quality_reason IS NOT NULL)
