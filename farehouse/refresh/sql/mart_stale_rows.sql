-- uses: upsert_mart, mart_incremental_refresh
SELECT DISTINCT
    m.booking_id,
    CASE
        WHEN r.booking_id IS NULL THEN 'withdrawn'
        WHEN coalesce(m.booking_updated_at, '-infinity') < r.booking_updated_at THEN 'older_version'
        WHEN m.search_created_at IS NULL AND r.search_created_at IS NOT NULL THEN 'search_missing'
    END AS problem,
    m.booking_updated_at AS merged_updated_at, r.booking_updated_at AS right_updated_at
FROM upsert_mart m LEFT JOIN mart_incremental_refresh r ON r.booking_id = m.booking_id
WHERE m.booking_id IS NOT NULL AND problem IS NOT NULL
