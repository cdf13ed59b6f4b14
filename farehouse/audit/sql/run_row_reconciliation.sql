-- uses: current_reports
WITH reported AS (
    SELECT
        run_key, dataset,
        [json_extract(e, '$.row_count') FOR e IN json_extract(landed, '$.landed_files[*]')
            IF (e ->> '$.dataset') = dataset][1] AS landed_rows,
        [json_extract(e, '$.loaded_rows') FOR e IN json_extract(loaded, '$.load_jobs[*]')
            IF (e ->> '$.dataset') = dataset][1] AS loaded_rows,
        [json_extract(e, '$.row_count') FOR e IN outputs
            IF string_split(e ->> '$.table', '.')[-1] = dataset || '_clean'][1] AS clean_rows,
        [json_extract(e, '$.row_count') FOR e IN outputs
            IF string_split(e ->> '$.table', '.')[-1] = dataset || '_reject'][1] AS reject_rows
    FROM (
        SELECT *, built -> '$.output_tables[*]' AS outputs, unnest(['booking', 'search']) AS dataset
        FROM current_reports WHERE built IS NOT NULL
    )
)
SELECT
    *,
    CASE
        WHEN landed_rows + loaded_rows + clean_rows + reject_rows IS NULL THEN 'unknown'
        WHEN landed_rows = loaded_rows AND loaded_rows = clean_rows + reject_rows THEN 'pass'
        ELSE 'fail'
    END AS status
FROM (SELECT run_key, dataset, TRY_CAST(regexp_extract(COLUMNS('_rows$')::VARCHAR, '^-?\d+$') AS BIGINT) FROM reported)
