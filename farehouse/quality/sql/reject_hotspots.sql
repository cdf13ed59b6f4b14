-- uses: search_typed
WITH sliced AS (
    SELECT
        unnest(['environment', 'market']) AS slice_column, unnest([environment, market]) AS slice_value,
        created_at::DATE AS created_date, quality_reason
    FROM search_typed WHERE created_at IS NOT NULL
), suspects AS (
    SELECT * FROM sliced WHERE quality_reason IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
)
SELECT
    s.*,
    count(*) FILTER (r.created_date = s.created_date) AS day_rows,
    count(*) FILTER (r.created_date = s.created_date AND r.quality_reason = s.quality_reason) AS day_failed,
    count(*) FILTER (r.created_date <> s.created_date) AS other_rows,
    count(*) FILTER (r.created_date <> s.created_date AND r.quality_reason = s.quality_reason) AS other_failed
FROM suspects s JOIN sliced r ON r.slice_column = s.slice_column AND r.slice_value IS NOT DISTINCT FROM s.slice_value
GROUP BY ALL HAVING other_rows > 0 AND day_failed * other_rows >= 5 * other_failed * day_rows
