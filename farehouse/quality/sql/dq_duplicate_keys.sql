-- uses: booking_typed, search_typed, booking_enriched
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'booking_typed' AS table_name, booking_id AS key_value, to_json(t) AS whole_row FROM booking_typed t
    UNION ALL SELECT 'search_typed', request_id, to_json(t) FROM search_typed t
    UNION ALL SELECT 'provider_clean', provider_id::VARCHAR, to_json(t) FROM provider_clean t
    UNION ALL SELECT 'airport_reference_clean', airport_code, to_json(t) FROM airport_reference_clean t
    UNION ALL SELECT 'booking_enriched', booking_id, to_json(t) FROM booking_enriched t
)
GROUP BY ALL HAVING count(*) > 1
