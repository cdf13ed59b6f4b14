-- uses: fact_checks, booking_enriched
-- Without the wording of the messages.
SELECT
    name, if(metric_value = 0, 'pass', 'fail') AS status, metric_value, 0::BIGINT AS expected_value,
    if(max(metric_value) OVER () = 0, 'pass', 'fail') AS overall_status
FROM (
    SELECT name, metric_value FROM fact_checks WHERE scope = 'first' AND cleaned
    UNION ALL
    SELECT 'mart_booking_enriched_duplicate_grain_zero', count(*)
    FROM (SELECT booking_id FROM booking_enriched GROUP BY ALL HAVING count(*) > 1)
)
