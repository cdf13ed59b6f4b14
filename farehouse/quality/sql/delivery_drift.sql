-- uses: delivered_bookings, delivered_searches
WITH cells AS (
    SELECT
        'search' AS dataset, delivery,
        unnest(['environment', 'market', 'origin', 'destination', 'selected_currency', 'quality_reason'])
            AS column_name,
        unnest([environment, market, origin, destination, selected_currency, quality_reason]) AS content
    FROM delivered_searches
    UNION ALL
    SELECT
        'booking', delivery,
        unnest(['provider_id', 'origin', 'destination', 'currency', 'status_code', 'quality_reason']),
        unnest([provider_id::VARCHAR, origin, destination, currency, status_code::VARCHAR, quality_reason])
    FROM delivered_bookings
), shares AS (
    SELECT
        dataset, column_name, count(*) FILTER (delivery = 1) AS old_rows, count(*) FILTER (delivery = 2) AS new_rows,
        old_rows / nullif(sum(old_rows) OVER whole, 0) - new_rows / nullif(sum(new_rows) OVER whole, 0) AS shift
    FROM cells GROUP BY dataset, column_name, content WINDOW whole AS (PARTITION BY dataset, column_name)
)
SELECT
    dataset, column_name, sum(abs(shift)) / 2 AS distance,
    count(*) FILTER (old_rows = 0) AS new_values, count(*) FILTER (new_rows = 0) AS lost_values
FROM shares GROUP BY ALL
