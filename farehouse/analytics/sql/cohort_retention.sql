-- uses: search_outcomes
WITH activity AS (
    SELECT
        user_id, times_booked, date_trunc('week', created_at)::DATE AS search_week,
        min(search_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM search_outcomes WHERE user_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    cohort_week, (search_week - cohort_week) // 7 AS week_number, cohort_users, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (times_booked > 0) AS booking_users, active_users / cohort_users AS retention
FROM activity
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM activity GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, search_week, cohort_users
