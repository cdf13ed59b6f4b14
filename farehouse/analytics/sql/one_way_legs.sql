-- uses: fare_quotes
-- The direct fares from which the cheapest connections are put together.
SELECT
    price_currency, date_trunc('month', departure_date)::DATE AS departure_month, origin, destination,
    quantile_disc(cheapest_price, 0.5) AS direct_price
FROM fare_quotes WHERE direction_type_expected = 'oneway' GROUP BY ALL
