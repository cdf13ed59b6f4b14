-- uses: ranked_facts
SELECT *, row_count / sum(row_count) OVER (PARTITION BY dataset, created_date) AS share
FROM (
    SELECT
        dataset, created_at::DATE AS created_date,
        if(place > 1, 'duplicate_not_latest', coalesce(quality_reason, 'clean')) AS outcome, count(*) AS row_count
    FROM ranked_facts WHERE scope = 'first' GROUP BY ALL
)
