-- uses: search_typed
SELECT
    if(quality_reason IS NULL, 'accepted', 'quarantine') AS target_table, created_at::DATE AS created_date,
    quality_reason, count(*) AS row_count
FROM search_typed GROUP BY ALL
