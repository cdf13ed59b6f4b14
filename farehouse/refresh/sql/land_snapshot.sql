-- uses: source_profile
SELECT '20260501T000000Z' AS run_id, * FROM source_profile
UNION ALL
SELECT '20260515T000000Z', * REPLACE (
    CASE dataset
        WHEN 'booking' THEN (SELECT count(*) FROM flight_bookings_next)
        WHEN 'search' THEN (SELECT count(*) FROM flight_searches_next)
        ELSE row_count
    END AS row_count
)
FROM source_profile
