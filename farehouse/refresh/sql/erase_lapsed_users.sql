-- uses: upsert_mart
WITH stored(layer, table_name, run_id, users) AS (
    VALUES
        ('landing', 'search', '20260501T000000Z', (SELECT list(user_id) FROM flight_searches)),
        ('landing', 'search', '20260515T000000Z', (SELECT list(user_id) FROM flight_searches_next)),
        ('raw', 'search', NULL, (SELECT list(user_id) FROM flight_searches_next)),
        ('staging', 'search_clean', NULL, (
            SELECT list(user_id) FROM ranked_searches WHERE scope = 'next' AND place = 1 AND quality_reason IS NULL
        )),
        ('staging', 'search_reject', NULL, (
            SELECT list(user_id) FROM ranked_searches WHERE scope = 'next' AND (place > 1 OR quality_reason NOT NULL)
        )),
        ('mart', 'booking_enriched', NULL, (SELECT list(user_id) FROM upsert_mart))
), active AS (
    SELECT DISTINCT user_id AS kept FROM delivered_searches WHERE created_at >= TIMESTAMP '2026-03-01'
)
SELECT
    layer, table_name, run_id, coalesce(any_value(len(users)), 0) AS row_count,
    count(user_id) - count(kept) AS erased_rows, row_count - count(kept) AS anonymous_rows,
    count(DISTINCT kept) AS users_left
FROM (SELECT *, unnest(coalesce(users, [NULL])) AS user_id FROM stored) LEFT JOIN active ON user_id = kept
GROUP BY layer, table_name, run_id
