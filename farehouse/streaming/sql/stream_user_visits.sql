-- uses: search_typed
WITH activity AS (
    FROM search_typed WHERE quality_reason IS NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
), starts AS (
    SELECT user_id, created_at AS started_at FROM activity
    QUALIFY coalesce(created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at) + INTERVAL 30 MINUTES,
        true)
)
SELECT starts.user_id, started_at, max(created_at) AS ended_at, count(DISTINCT request_id) AS requests
FROM activity ASOF JOIN starts ON starts.user_id = activity.user_id AND started_at <= created_at
GROUP BY ALL
