-- uses: booking_clean, search_clean
SELECT
    group_level::BIGINT AS group_level, currency,
    if(group_level >= 2, date_trunc('month', created_at)::DATE, NULL) AS booking_month,
    if(group_level >= 3, market, NULL) AS market, if(group_level = 4, provider_id, NULL) AS provider_id,
    count(*) AS bookings, sum(total) FILTER (isfinite(total)) AS revenue,
    avg(total) FILTER (isfinite(total)) AS mean_total
FROM (SELECT b.*, market, unnest([1, 2, 3, 4]) AS group_level
    FROM booking_clean b LEFT JOIN search_clean USING (request_id))
GROUP BY ALL
