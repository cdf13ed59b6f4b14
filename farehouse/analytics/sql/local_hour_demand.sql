-- uses: search_outcomes, airport_reference_clean
WITH zones AS (
    SELECT airport_code AS origin, min(timezone) AS zone_name
    FROM airport_reference_clean
    WHERE timezone = 'UTC'
        OR timezone IN (SELECT name FROM pg_timezone_names() WHERE name LIKE '%/%' AND name NOT LIKE 'SystemV/%')
    GROUP BY ALL
)
SELECT
    isodow(clock) AS local_weekday, hour(clock) AS local_hour,
    count(*) AS searches, count(*) FILTER (times_booked > 0) AS booked_searches
FROM (
    SELECT timezone(zone_name, timezone('UTC', created_at)) AS clock, times_booked
    FROM search_outcomes LEFT JOIN zones USING (origin) WHERE created_at IS NOT NULL
)
GROUP BY ALL
