-- uses: land_snapshot, fact_checks, upsert_merge_log
WITH landed AS (
    FROM land_snapshot WHERE run_id = '20260515T000000Z'
), staged AS (
    SELECT dataset, min(row_count) AS clean_rows, max(row_count) AS all_rows
    FROM fact_checks WHERE scope = 'next' GROUP BY ALL
), later_steps(step, name, metric_value) AS (
    SELECT 'transform', dataset || '_clean', row_count FROM landed WHERE domain = 'reference'
    UNION ALL SELECT 'transform', dataset || '_clean', clean_rows FROM staged
    UNION ALL SELECT 'transform', dataset || '_reject', all_rows - clean_rows FROM staged
    UNION ALL SELECT 'transform', 'booking_enriched', count(*) FROM upsert_mart
    UNION ALL SELECT 'dq', name, metric_value FROM fact_checks WHERE scope = 'next' AND cleaned
    UNION ALL
    SELECT 'dq', 'mart_booking_enriched_duplicate_grain_zero', count(*)
    FROM (SELECT booking_id FROM upsert_mart GROUP BY ALL HAVING count(*) > 1)
)
SELECT unnest(['profile', 'extract-upload', 'load-raw']) AS step, dataset AS name, row_count AS metric_value,
    'done' AS status
FROM landed
UNION ALL
SELECT *, CASE WHEN step = 'transform' THEN 'done' WHEN metric_value = 0 THEN 'pass' ELSE 'fail' END
FROM later_steps WHERE EXISTS (FROM upsert_merge_log WHERE merge_number = 2 AND status = 'merged')
