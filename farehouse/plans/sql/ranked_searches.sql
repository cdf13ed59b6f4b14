-- uses: delivered_searches
-- Search versions ranked within each scope: one delivery, both together, or those known on 1 March.
SELECT *, row_number() OVER (
    PARTITION BY scope, request_id
    ORDER BY created_at DESC, session_id DESC, environment DESC, origin DESC, destination DESC,
        departure_date DESC, return_date DESC, direction_type DESC, direction_type_expected DESC, locale DESC,
        market DESC, selected_currency DESC, user_id DESC, passenger_adult DESC, passenger_child DESC,
        passenger_infant DESC, cheapest_price DESC, flight_count DESC, price_currency DESC
) AS place
FROM (
    SELECT if(delivery = 1, 'first', 'next') AS scope, * EXCLUDE (delivery) FROM delivered_searches
    UNION ALL SELECT 'both', * EXCLUDE (delivery) FROM delivered_searches
    UNION ALL SELECT 'past', * EXCLUDE (delivery) FROM delivered_searches
    WHERE delivery = 1 AND created_at < TIMESTAMP '2026-03-01'
)
