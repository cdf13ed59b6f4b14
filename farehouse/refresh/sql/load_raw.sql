-- uses: land_snapshot
SELECT run_id, dataset, domain, 'raw.' || dataset AS target_table, 'loaded' AS status, row_count AS loaded_rows
FROM land_snapshot
