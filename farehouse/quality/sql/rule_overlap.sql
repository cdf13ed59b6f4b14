-- uses: ranked_facts
SELECT
    dataset, array_to_string(broken, ',') AS broken_rules, len(broken) AS rule_count,
    count(*) AS row_count, count(*) FILTER (place = 1) AS newest_rows
FROM ranked_facts WHERE scope = 'first' AND len(broken) > 0 GROUP BY dataset, broken
