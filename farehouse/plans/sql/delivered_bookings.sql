-- uses: white_space
-- The typed booking rows of both deliveries.
WITH tidy AS (
    SELECT
        * EXCLUDE (origin, destination, currency, departure_date, return_date),
        upper(trim(COLUMNS(['origin', 'destination', 'currency', 'departure_date', 'return_date']), (FROM white_space)))
    FROM (SELECT 1 AS delivery, * FROM flight_bookings UNION ALL SELECT 2, * FROM flight_bookings_next)
), converted AS (
    SELECT
        delivery, id AS booking_id, request_id, provider_id, origin, destination,
        TRY_CAST(regexp_replace(regexp_extract(COLUMNS('_date$'), '^\d{4}-\d\d?-\d\d?$'), '^0000.*', '') AS DATE),
        if(return_date <> '', 'roundtrip', 'oneway') AS direction_type,
        if(is_one_way = 1, 'oneway', 'roundtrip') AS direction_type_from_flag,
        currency, total, make_timestamp(COLUMNS('_at$') // 1000), is_one_way, status_code
    FROM tidy
), judged AS (
    SELECT *, list_filter([
        if(origin = destination, 'origin_equals_destination', NULL),
        if(NOT regexp_full_match(currency, '[A-Z]{3}'), 'invalid_currency', NULL),
        if(total < 0, 'negative_total', NULL),
        if(direction_type <> direction_type_from_flag, 'direction_flag_mismatch', NULL),
        if(departure_date IS NULL, 'invalid_departure_date', NULL)
    ], lambda reason: reason IS NOT NULL) AS broken
    FROM converted
)
SELECT *, broken[1] AS quality_reason FROM judged
