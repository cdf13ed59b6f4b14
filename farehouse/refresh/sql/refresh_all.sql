-- uses: source_profile, build_layers, dq_report
SELECT unnest(['profile', 'extract-upload', 'load-raw']) AS step, dataset AS name, row_count AS metric_value,
    'done' AS status
FROM source_profile
UNION ALL SELECT 'transform', table_name, row_count, 'done' FROM build_layers
UNION ALL SELECT 'dq', name, metric_value, status FROM dq_report
