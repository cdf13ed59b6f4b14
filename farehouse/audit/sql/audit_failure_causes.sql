-- uses: audit_evidence
-- Without the wording of the errors.
WITH tested AS (
    SELECT *, unnest(CASE name
        WHEN 'run_all_step_order_consistency' THEN ['run_all_report']
        WHEN 'run_id_consistency_across_reports' THEN ['extract_upload_manifest', 'load_raw_report', 'run_all_report']
        WHEN 'load_raw_step_count_consistency' THEN ['load_raw_report', 'run_all_report']
        WHEN 'transform_step_count_consistency' THEN ['transform_report', 'run_all_report']
        WHEN 'dq_overall_status_pass' THEN ['dq_report']
        ELSE [name[:-8]]
    END) AS artifact
    FROM audit_evidence WHERE status = 'fail'
), at_fault AS (
    SELECT tested.*, present::INT + usable::INT AS health
    FROM tested JOIN audit_completeness AS report
        ON report.run_key = tested.run_key AND report.name = artifact || '_exists'
    QUALIFY health = min(health) OVER (PARTITION BY tested.run_key, tested.name)
), causes AS (
    SELECT
        run_key, name, ['missing_report', 'unreadable_report', 'content'][health + 1] AS cause,
        string_agg(artifact, ',' ORDER BY artifact) AS artifacts, metric_value, expected_value
    FROM at_fault GROUP BY ALL
), step_lists AS (
    SELECT
        run_key, name,
        [if(json_type(step) = 'VARCHAR', step ->> '$', '') FOR step IN json_extract(ran, '$.executed_order[*]')]
            AS executed_order,
        [
            if(json_type(entry, '$.step') = 'VARCHAR', entry ->> '$.step', '')
            FOR entry IN json_extract(ran, '$.results[*]') IF json_type(entry) = 'OBJECT'
        ] AS recorded_steps,
        ['profile', 'extract-upload', 'load-raw', 'transform', 'dq'][1:metric_value] AS expected_prefix
    FROM audit_step_order JOIN current_reports USING (run_key) WHERE metric_value IS NOT NULL
)
SELECT
    causes.*, manifest_run_id, load_run_id, step_run_id,
    array_to_string(COLUMNS('executed_order|recorded_steps|expected_prefix'), ',')
FROM causes LEFT JOIN audit_run_id USING (run_key, name) LEFT JOIN step_lists USING (run_key, name)
