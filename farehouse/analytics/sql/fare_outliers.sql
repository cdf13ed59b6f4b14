-- uses: fare_quotes
SELECT *, if(cheapest_price > median_price, 'high', 'low') AS side
FROM (
    SELECT
        request_id, origin, destination, direction_type_expected, price_currency, cheapest_price,
        quantile_disc(cheapest_price, 0.5) OVER fares AS median_price, count(*) OVER fares AS group_quotes
    FROM fare_quotes WINDOW fares AS (PARTITION BY origin, destination, direction_type_expected, price_currency)
)
WHERE group_quotes >= 5 AND (cheapest_price > 4 * median_price OR median_price > 4 * cheapest_price)
