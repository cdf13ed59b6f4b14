-- uses: search_clean
WITH RECURSIVE seats AS (
    SELECT DISTINCT user_id, session_id FROM search_clean WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id AS reached, b.user_id AS neighbour FROM seats a JOIN seats b USING (session_id)
), reach(user_id, reached) AS (
    SELECT user_id, user_id FROM seats
    UNION SELECT user_id, neighbour FROM reach JOIN links USING (reached)
), members AS (
    SELECT user_id, min(reached) AS cluster_id FROM reach GROUP BY ALL
)
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT user_id) AS cluster_users, count(DISTINCT session_id) AS cluster_sessions
    FROM members JOIN seats USING (user_id) GROUP BY ALL
) USING (cluster_id)
