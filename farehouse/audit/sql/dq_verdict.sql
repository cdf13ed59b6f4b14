-- uses: current_reports
WITH verdicts AS (
    SELECT
        run_key, is_strict AS "strict",
        if(
            list_has_all(
                if(is_strict, ['pass'], ['pass', 'pending']),
                [coalesce(entry ->> '$.status', '') FOR entry IN json_extract(checked, '$.checks[*]')]
            ),
            'pass', 'fail'
        ) AS overall_status,
        coalesce(list_aggregate(
            [(entry ->> '$.name') FOR entry IN json_extract(checked, '$.checks[*]') IF (entry ->> '$.status') = 'fail'],
            'string_agg', ','
        ), '') AS failed_checks,
        if(json_type(checked, '$.overall_status') = 'VARCHAR', checked ->> '$.overall_status', NULL) AS recorded_status
    FROM current_reports WHERE json_type(checked, '$.checks') = 'ARRAY'
)
SELECT *, overall_status IS NOT DISTINCT FROM recorded_status AS agrees FROM verdicts
