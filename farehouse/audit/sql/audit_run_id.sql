-- uses: step_results
SELECT
    run_key, 'run_id_consistency_across_reports' AS name,
    CASE
        WHEN NOT is_strict THEN 'pending'
        WHEN manifest_run_id = load_run_id AND load_run_id = step_run_id THEN 'pass'
        ELSE 'fail'
    END AS status,
    manifest_run_id, load_run_id, step_run_id
FROM (
    SELECT
        run_key, is_strict, nullif(landed ->> '$.run_id', '') AS manifest_run_id,
        nullif(loaded ->> '$.run_id', '') AS load_run_id, nullif(result ->> '$.run_id', '') AS step_run_id
    FROM current_reports LEFT JOIN (FROM step_results WHERE step = 'extract-upload') USING (run_key)
)
