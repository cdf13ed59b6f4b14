-- uses: ranked_bookings, ranked_searches, provider_clean, airport_reference_clean
-- The mart of each scope.
WITH booked AS (
    SELECT * RENAME (origin AS origin_airport_code, destination AS destination_airport_code)
    FROM ranked_bookings WHERE place = 1 AND quality_reason IS NULL
), searched AS (
    SELECT
        scope, request_id, market, locale, environment, session_id, user_id, selected_currency,
        COLUMNS('^(price_currency|cheapest_price|flight_count|created_at)$') AS 'search_\1', COLUMNS('^passenger_')
    FROM ranked_searches WHERE place = 1 AND quality_reason IS NULL
)
SELECT
    scope, booking_id, request_id, provider_id, provider_name, provider_slug, is_active AS provider_is_active,
    COLUMNS('^origin_'), COLUMNS('^destination_'),
    departure_date, return_date, direction_type, direction_type_from_flag, currency, total,
    market, locale, environment, session_id, user_id, selected_currency,
    search_price_currency, search_cheapest_price, search_flight_count, COLUMNS('^passenger_'),
    created_at AS booking_created_at, updated_at AS booking_updated_at, search_created_at
FROM booked
LEFT JOIN searched USING (scope, request_id)
LEFT JOIN provider_clean USING (provider_id)
LEFT JOIN (SELECT COLUMNS('.+') AS 'origin_\0' FROM airport_reference_clean) USING (origin_airport_code)
LEFT JOIN (SELECT COLUMNS('.+') AS 'destination_\0' FROM airport_reference_clean) USING (destination_airport_code)
