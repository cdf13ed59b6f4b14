-- uses: search_clean
WITH seen AS (
    SELECT session_id, destination, count(*) OVER (PARTITION BY destination) AS sessions
    FROM (SELECT DISTINCT session_id, destination FROM search_clean WHERE session_id IS NOT NULL AND destination <> '')
), compared AS (
    SELECT
        a.destination, b.destination AS other_destination, count(*) AS shared_sessions,
        count(*) / (any_value(a.sessions + b.sessions) - count(*)) AS similarity
    FROM seen a JOIN seen b ON a.session_id = b.session_id AND a.destination <> b.destination GROUP BY ALL
)
SELECT
    destination,
    row_number() OVER (PARTITION BY destination ORDER BY similarity DESC, shared_sessions DESC, other_destination)
        AS affinity_rank,
    other_destination, shared_sessions, similarity
FROM compared QUALIFY affinity_rank <= 5
