-- uses: search_outcomes
SELECT
    origin, destination, direction_type_expected, count(*) AS searches,
    count(*) FILTER (flight_count = 0) AS empty_searches, count(*) FILTER (times_booked > 0) AS booked_searches,
    sum(times_booked)::BIGINT AS bookings, booked_searches / searches AS conversion
FROM search_outcomes GROUP BY origin, destination, direction_type_expected
