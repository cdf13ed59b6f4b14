WITH documents AS (
    SELECT 'flight_bookings' AS table_name, to_json(t) AS document FROM flight_bookings t
    UNION ALL SELECT 'providers', to_json(t) FROM providers t
    UNION ALL SELECT 'airports', to_json(t) FROM airports t
    UNION ALL SELECT 'flight_searches', to_json(t) FROM (
        SELECT
            * EXCLUDE (passenger_types, price_detay),
            passenger_types.adult AS "passenger_types.adult",
            passenger_types.child AS "passenger_types.child",
            passenger_types.infant AS "passenger_types.infant",
            price_detay.cheapest_price AS "price_detay.cheapest_price",
            price_detay.flight_count AS "price_detay.flight_count",
            price_detay.currency AS "price_detay.currency"
        FROM flight_searches
    ) t
), counted AS (
    SELECT
        table_name, cell.key AS column_name,
        if(cell.type = 'DOUBLE' AND cell.value::VARCHAR = '-0.0', '0.0', cell.value ->> '$') AS content, count(*) AS n
    FROM documents, json_each(document) AS cell GROUP BY ALL
), text_columns AS (
    SELECT table_name, column_name, true AS is_text FROM information_schema.columns WHERE data_type = 'VARCHAR'
    UNION SELECT 'flight_searches', 'price_detay.currency', true
)
SELECT
    table_name, column_name, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS null_count,
    count(content) AS distinct_count,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
    if(is_text, coalesce(sum(n) FILTER (regexp_full_match(content, '[\pZ\t-\r\x85]*')), 0), NULL)::BIGINT
        AS blank_count,
    if(is_text, max(length(content)), NULL) AS max_length
FROM counted LEFT JOIN text_columns USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
