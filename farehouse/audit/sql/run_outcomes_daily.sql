-- uses: current_reports
WITH spans AS (
    SELECT
        run_key, make_timestamp(epoch_us(min(written_at)))::DATE AS run_date,
        (epoch_us(max(written_at)) - epoch_us(min(written_at))) / 1e6 AS span,
        count(DISTINCT (artifact, written_at)) > count(DISTINCT artifact) AS retried
    FROM run_reports GROUP BY run_key
)
SELECT
    run_date, is_strict AS "strict",
    CASE
        WHEN json_type(ran, '$.failed_step') = 'VARCHAR' THEN ran ->> '$.failed_step'
        WHEN (ran ->> '$.overall_status') = 'pass' THEN 'pass'
        ELSE 'unknown'
    END AS outcome,
    count(*) AS runs, count(*) FILTER (retried) AS retried_runs, avg(span) AS mean_seconds, max(span) AS max_seconds
FROM spans JOIN current_reports USING (run_key) GROUP BY ALL
