-- uses: search_clean
SELECT
    market, row_number() OVER (PARTITION BY market ORDER BY sessions DESC, searches DESC, origin, destination)
        AS route_rank,
    origin, destination, sessions, searches
FROM (
    SELECT market, origin, destination, count(DISTINCT session_id) AS sessions, count(*) AS searches
    FROM search_clean WHERE market <> '' AND origin <> '' AND destination <> '' GROUP BY ALL
)
QUALIFY route_rank <= 10
