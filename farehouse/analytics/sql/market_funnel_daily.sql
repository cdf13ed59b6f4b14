-- uses: search_outcomes
SELECT
    session_date, market, environment, count(DISTINCT session_id) AS sessions, count(*) AS searches,
    count(DISTINCT session_id) FILTER (flight_count > 0) AS sessions_with_flights,
    count(DISTINCT session_id) FILTER (times_booked > 0) AS booked_sessions, booked_sessions / sessions AS conversion
FROM (
    SELECT
        session_id, flight_count, times_booked, first_value(created_at::DATE) OVER in_order AS session_date,
        first_value(market) OVER in_order AS market, first_value(environment) OVER in_order AS environment
    FROM search_outcomes WHERE session_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY created_at, request_id NULLS LAST)
)
GROUP BY session_date, market, environment
