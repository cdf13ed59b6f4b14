-- uses: white_space
-- The typed search rows of both deliveries.
WITH flat AS (
    SELECT *, passenger_types.*, price_detay.*
    FROM (SELECT 1 AS delivery, * FROM flight_searches UNION ALL SELECT 2, * FROM flight_searches_next)
), tidy AS (
    SELECT
        delivery, environment, locale, request_id, session_id, user_id, created_at,
        adult, child, infant, cheapest_price, flight_count,
        upper(trim(COLUMNS('origin|destination|market|currency|_date'), (FROM white_space))),
        lower(trim(direction_type, (FROM white_space))) AS direction_type
    FROM flat
), converted AS (
    SELECT
        delivery, environment, origin, destination,
        TRY_CAST(regexp_replace(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d?-\d\d?$'), '^0000.*', '') AS DATE),
        direction_type, if(return_date <> '', 'roundtrip', 'oneway') AS direction_type_expected,
        locale, market, selected_currency, request_id, session_id, user_id,
        make_timestamp(created_at // 1000) AS created_at,
        adult AS passenger_adult, child AS passenger_child, infant AS passenger_infant,
        cheapest_price, flight_count, currency AS price_currency
    FROM tidy
), judged AS (
    SELECT *, list_filter([
        if(origin = destination, 'origin_equals_destination', NULL),
        if(direction_type <> direction_type_expected, 'direction_return_date_mismatch', NULL),
        if(NOT regexp_full_match(selected_currency, '[A-Z]{3}'), 'invalid_selected_currency', NULL),
        if(NOT regexp_full_match(price_currency, '[A-Z]{3}'), 'invalid_price_currency', NULL),
        if(cheapest_price < 0, 'negative_cheapest_price', NULL),
        if(departure_date IS NULL, 'invalid_departure_date', NULL)
    ], lambda reason: reason IS NOT NULL) AS broken
    FROM converted
)
SELECT *, broken[1] AS quality_reason FROM judged
