WITH required(file_name, dataset, domain) AS (
    VALUES
        ('airports.parquet', 'airport_reference', 'reference'),
        ('provider.parquet', 'provider', 'reference'),
        ('booking_10k.parquet', 'booking', 'fact'),
        ('search_500k.parquet', 'search', 'fact')
), wanted AS (
    SELECT run_key, file_name FROM source_listing
    UNION SELECT run_key, unnest((SELECT list(file_name) FROM required)) FROM source_listing
)
SELECT
    run_key, file_name,
    coalesce(dataset, regexp_replace(file_name, '(?s)^(.+)\.[^.]+$', '\1')) AS dataset,
    coalesce(domain, 'unknown') AS domain, size_bytes IS NOT NULL AS present, size_bytes,
    count(size_bytes) FILTER (required.dataset IS NOT NULL) OVER (PARTITION BY run_key) = 4 AS can_load
FROM wanted LEFT JOIN source_listing USING (run_key, file_name) LEFT JOIN required USING (file_name)
