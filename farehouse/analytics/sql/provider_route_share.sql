-- uses: booking_clean
SELECT
    origin, destination, provider_id, count(*) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS share,
    rank() OVER (PARTITION BY origin, destination ORDER BY count(*) DESC) AS provider_rank,
    CASE
        WHEN provider_id IN (SELECT id FROM providers WHERE is_active = 1) THEN 'active'
        WHEN provider_id IN (SELECT id FROM providers) THEN 'inactive'
        ELSE 'unknown'
    END AS provider_state
FROM booking_clean WHERE origin <> '' AND destination <> '' AND provider_id IS NOT NULL
GROUP BY origin, destination, provider_id
