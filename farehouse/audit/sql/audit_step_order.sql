-- uses: current_reports
WITH lists AS (
    SELECT
        run_key, ran ->> '$.executed_order[*]' AS executed,
        [(entry ->> '$.step') FOR entry IN json_extract(ran, '$.results[*]') IF json_type(entry) = 'OBJECT'] AS recorded
    FROM current_reports WHERE json_type(ran, '$.executed_order') = 'ARRAY' AND json_type(ran, '$.results') = 'ARRAY'
)
SELECT
    run_key, 'run_all_step_order_consistency' AS name,
    if(
        executed = recorded
            AND executed = ['profile', 'extract-upload', 'load-raw', 'transform', 'dq'][1:len(executed)],
        'pass', 'fail'
    ) AS status,
    len(executed) AS metric_value, len(recorded) AS expected_value
FROM current_reports LEFT JOIN lists USING (run_key)
