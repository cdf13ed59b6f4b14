-- uses: current_reports
WITH entries AS (
    SELECT *, entry ->> '$.status' AS status, entry ->> '$.metric_value' AS metric
    FROM (SELECT checked_at, unnest(checked -> '$.checks[*]') AS entry FROM current_reports)
    WHERE json_type(entry, '$.name') = 'VARCHAR'
)
SELECT
    date_trunc('week', make_timestamp(epoch_us(checked_at)))::DATE AS week_start, entry ->> '$.name' AS name,
    count(*) AS evaluations, count(*) FILTER (status = 'fail') AS fail_count,
    count(*) FILTER (status = 'pending') AS pending_count,
    count(*) FILTER (status = 'fail' AND metric IS NULL) AS unmeasured_count,
    coalesce(sum(TRY_CAST(metric AS BIGINT)) FILTER (
        status = 'fail' AND json_type(entry, '$.metric_value') IN ('BIGINT', 'UBIGINT')
    ), 0)::BIGINT AS violations,
    fail_count / evaluations AS fail_rate
FROM entries GROUP BY week_start, name
