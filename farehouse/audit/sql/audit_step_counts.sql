-- uses: step_results
WITH claims AS (
    SELECT
        run_key, is_strict, unnest(['load-raw', 'transform']) AS step,
        unnest([loaded -> '$.load_jobs', built -> '$.output_tables']) AS listed,
        unnest(['$.table_count', '$.output_table_count']) AS counted_in
    FROM current_reports
), compared AS (
    SELECT run_key, step, json_array_length(listed)::BIGINT AS metric_value,
        TRY_CAST(result ->> counted_in AS BIGINT) AS expected_value
    FROM claims JOIN step_results USING (run_key, step)
    WHERE is_strict AND json_type(listed) = 'ARRAY' AND json_type(result, counted_in) IN ('BIGINT', 'UBIGINT')
)
SELECT
    run_key, replace(step, '-', '_') || '_step_count_consistency' AS name,
    CASE WHEN NOT is_strict THEN 'pending' WHEN metric_value = expected_value THEN 'pass' ELSE 'fail' END AS status,
    metric_value, expected_value
FROM claims LEFT JOIN compared USING (run_key, step)
