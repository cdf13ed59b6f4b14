-- uses: search_clean
WITH daily AS (
    SELECT origin, destination, created_at::DATE AS search_date, count(*) AS searches
    FROM search_clean WHERE created_at IS NOT NULL AND origin <> '' AND destination <> '' GROUP BY ALL
), compared AS (
    SELECT
        today.*, sum(other.searches) FILTER (today.search_date - other.search_date BETWEEN 0 AND 6)::BIGINT
            AS searches_7d,
        coalesce(sum(other.searches) FILTER (today.search_date - other.search_date BETWEEN 1 AND 28), 0) / 28
            AS baseline
    FROM daily today JOIN daily other USING (origin, destination) GROUP BY ALL
)
SELECT *, searches >= 5 AND searches >= 3 * baseline AS is_spike FROM compared
