-- uses: current_reports
-- The first result object that each run report records for a step.
SELECT run_key, entry ->> '$.step' AS step, arg_min(entry -> '$.result', place) AS result
FROM (
    SELECT run_key, unnest(ran -> '$.results[*]') AS entry, generate_subscripts(ran -> '$.results[*]', 1) AS place
    FROM current_reports
)
WHERE json_type(entry, '$.result') = 'OBJECT' GROUP BY ALL
