-- uses: search_clean
SELECT
    user_id, count(*) AS searches, max(recent) AS peak_searches,
    first(created_at ORDER BY recent DESC, created_at) AS peak_at, max(recent) >= 20 AS is_automated
FROM (
    SELECT
        user_id, created_at,
        count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(created_at) RANGE 599999999 PRECEDING) AS recent
    FROM search_clean WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY user_id
