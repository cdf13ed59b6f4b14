SELECT
    'airport_reference' AS dataset, 'reference' AS domain, (SELECT count(*) FROM airports) AS row_count,
    count(*) AS column_count, string_agg(column_name, ',') AS column_names
FROM (DESCRIBE airports)
UNION ALL
SELECT 'provider', 'reference', (SELECT count(*) FROM providers), count(*), string_agg(column_name, ',')
FROM (DESCRIBE providers)
UNION ALL
SELECT 'booking', 'fact', (SELECT count(*) FROM flight_bookings), count(*), string_agg(column_name, ',')
FROM (DESCRIBE flight_bookings)
UNION ALL
SELECT 'search', 'fact', (SELECT count(*) FROM flight_searches), count(*), string_agg(column_name, ',')
FROM (DESCRIBE SELECT * EXCLUDE (passenger_types, price_detay), passenger_types.*, price_detay.* FROM flight_searches)
