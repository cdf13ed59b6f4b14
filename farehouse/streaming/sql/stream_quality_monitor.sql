-- uses: search_typed
SELECT
    period_start, environment, count(*) AS row_count, count(quality_reason) AS invalid_rows,
    invalid_rows / row_count AS invalid_share, row_count >= 10 AND 4 * invalid_rows >= row_count AS alert
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM search_typed WHERE created_at IS NOT NULL
)
GROUP BY period_start, environment
