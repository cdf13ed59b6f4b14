-- uses: search_clean
-- The searches that showed a usable fare for a route.
FROM search_clean
WHERE origin <> '' AND destination <> '' AND price_currency IS NOT NULL AND created_at IS NOT NULL
    AND isfinite(cheapest_price) AND cheapest_price > 0
