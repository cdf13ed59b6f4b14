-- uses: booking_clean, search_clean
SELECT
    booking_id, request_id,
    concat_ws(',',
        if(b.origin <> s.origin, 'origin', NULL),
        if(b.destination <> s.destination, 'destination', NULL),
        if(b.departure_date <> s.departure_date, 'departure_date', NULL),
        if(b.return_date <> s.return_date, 'return_date', NULL),
        if(b.currency <> s.selected_currency, 'currency', NULL),
        if(b.created_at < s.created_at, 'booked_before_search', NULL)
    ) AS faults,
    len(string_split(faults, ',')) AS fault_count
FROM booking_clean b JOIN search_clean s USING (request_id)
WHERE faults <> ''
