-- uses: booking_clean, search_clean
SELECT booking_id, s.request_id AS proposed_request_id, s.user_id AS proposed_user_id, s.created_at AS searched_at
FROM (FROM booking_clean ANTI JOIN search_clean USING (request_id)) b
LEFT JOIN (FROM search_clean WHERE request_id IS NOT NULL) s
    ON s.origin = b.origin AND s.destination = b.destination AND s.departure_date = b.departure_date
    AND s.return_date IS NOT DISTINCT FROM b.return_date
    AND s.created_at BETWEEN b.created_at - INTERVAL 24 HOURS AND b.created_at
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY s.created_at DESC, s.request_id DESC) = 1
