-- uses: fare_quotes
SELECT
    origin, destination, departure_date, direction_type_expected, price_currency, count(*) AS quotes,
    min(cheapest_price) AS lowest_price, max(cheapest_price) AS highest_price,
    first(cheapest_price ORDER BY created_at DESC, cheapest_price) AS latest_price, max(created_at) AS latest_at
FROM fare_quotes GROUP BY ALL
