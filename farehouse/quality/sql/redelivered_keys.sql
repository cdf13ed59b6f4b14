-- uses: ranked_bookings, ranked_searches
WITH winners AS (
    SELECT 'booking' AS dataset, booking_id AS key_value, scope, created_at,
        to_json(struct_update(b, scope := NULL)) AS version
    FROM ranked_bookings b WHERE place = 1
    UNION ALL
    SELECT 'search', request_id, scope, created_at, to_json(struct_update(s, scope := NULL))
    FROM ranked_searches s WHERE place = 1
)
SELECT
    dataset, sent.created_at::DATE AS created_date,
    CASE
        WHEN known.version IS NULL THEN 'new_key'
        WHEN sent.version = known.version THEN 'same_version'
        WHEN sent.version = overall.version THEN 'newer_version'
        ELSE 'older_version'
    END AS relation,
    count(*) AS key_count
FROM (FROM winners WHERE scope = 'next') sent
JOIN (FROM winners WHERE scope = 'both') overall USING (dataset, key_value)
LEFT JOIN (FROM winners WHERE scope = 'first') known USING (dataset, key_value)
GROUP BY ALL
