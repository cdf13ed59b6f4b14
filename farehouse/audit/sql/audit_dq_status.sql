-- uses: current_reports
SELECT
    run_key, 'dq_overall_status_pass' AS name,
    CASE WHEN NOT is_strict THEN 'pending' WHEN (checked ->> '$.overall_status') = 'pass' THEN 'pass'
        ELSE 'fail' END AS status,
    if(is_strict AND json_type(checked, '$.overall_status') = 'VARCHAR', checked ->> '$.overall_status', NULL)
        AS metric_value,
    if(is_strict AND len(json_keys(checked)) > 0, 'pass', NULL) AS expected_value
FROM current_reports
