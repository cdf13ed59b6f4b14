-- uses: booking_clean, booking_reject, search_clean, search_reject, booking_enriched
SELECT 'staging' AS layer, 'provider_clean' AS table_name, count(*) AS row_count FROM provider_clean
UNION ALL SELECT 'staging', 'airport_reference_clean', count(*) FROM airport_reference_clean
UNION ALL SELECT 'staging', 'booking_clean', count(*) FROM booking_clean
UNION ALL SELECT 'staging', 'booking_reject', count(*) FROM booking_reject
UNION ALL SELECT 'staging', 'search_clean', count(*) FROM search_clean
UNION ALL SELECT 'staging', 'search_reject', count(*) FROM search_reject
UNION ALL SELECT 'mart', 'booking_enriched', count(*) FROM booking_enriched
