-- uses: fact_checks
SELECT name, dataset, metric_value, row_count, status FROM fact_checks WHERE scope = 'first' AND NOT cleaned
