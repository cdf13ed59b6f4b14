-- uses: search_typed
SELECT
    date_trunc('hour', created_at) AS hour_start, origin, destination, direction_type_expected, price_currency,
    count(DISTINCT request_id) AS requests,
    min(cheapest_price) FILTER (isfinite(cheapest_price) AND cheapest_price > 0) AS lowest_price
FROM search_typed WHERE quality_reason IS NULL AND request_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
