-- uses: ranked_facts
SELECT
    dataset, key_value, any_value(f.quality_reason) FILTER (place = 1) AS quality_reason, count(*) AS versions,
    count(*) FILTER (f.quality_reason IS NULL) AS valid_versions,
    max(version_at) FILTER (f.quality_reason IS NULL) AS last_valid_at
FROM ranked_facts f WHERE scope = 'first' AND key_value IS NOT NULL
GROUP BY dataset, key_value HAVING valid_versions > 0 AND bool_or(place = 1 AND f.quality_reason IS NOT NULL)
