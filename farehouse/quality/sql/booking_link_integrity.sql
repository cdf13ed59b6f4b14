-- uses: booking_clean, search_clean, provider_clean, airport_reference_clean
SELECT
    booking_id, request_id,
    CASE
        WHEN request_id IS NULL THEN 'no_id'
        WHEN request_id IN (SELECT request_id FROM search_clean) THEN 'clean'
        WHEN request_id IN (SELECT request_id FROM flight_searches) THEN 'rejected'
        WHEN request_id IN (SELECT request_id FROM flight_searches_next) THEN 'late'
        ELSE 'missing'
    END AS search_link,
    (SELECT count(*) FROM provider_clean p WHERE p.provider_id = b.provider_id) AS provider_matches,
    (SELECT count(*) FROM airport_reference_clean WHERE airport_code = b.origin) AS origin_matches,
    (SELECT count(*) FROM airport_reference_clean WHERE airport_code = b.destination) AS destination_matches
FROM booking_clean b
