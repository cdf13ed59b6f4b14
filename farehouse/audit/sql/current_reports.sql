-- One row per run with its usable report of each kind.
WITH latest AS (
    SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS report
    FROM run_reports
    QUALIFY row_number() OVER (PARTITION BY run_key, artifact ORDER BY written_at DESC, body DESC) = 1
)
SELECT
    run_key, run_key IN (SELECT run_key FROM run_reports WHERE "strict") AS is_strict, list(artifact) AS artifacts,
    any_value(report) FILTER (artifact = 'profile_summary') AS profiled,
    any_value(report) FILTER (artifact = 'extract_upload_manifest') AS landed,
    any_value(report) FILTER (artifact = 'load_raw_report') AS loaded,
    any_value(report) FILTER (artifact = 'transform_report') AS built,
    any_value(report) FILTER (artifact = 'dq_report') AS checked,
    any_value(report) FILTER (artifact = 'run_all_report') AS ran,
    any_value(written_at) FILTER (artifact = 'dq_report') AS checked_at
FROM latest GROUP BY run_key
