-- uses: current_reports
SELECT
    run_key, artifact || '_exists' AS name,
    CASE
        WHEN NOT is_strict AND artifact IN ('load_raw_report', 'transform_report', 'dq_report') THEN 'pending'
        WHEN report IS NULL THEN 'fail'
        ELSE 'pass'
    END AS status,
    list_contains(artifacts, artifact) AS present, report IS NOT NULL AS usable
FROM (
    SELECT
        *, unnest([profiled, landed, loaded, built, checked, ran]) AS report,
        unnest([
            'profile_summary', 'extract_upload_manifest', 'load_raw_report', 'transform_report', 'dq_report',
            'run_all_report'
        ]) AS artifact
    FROM current_reports
)
