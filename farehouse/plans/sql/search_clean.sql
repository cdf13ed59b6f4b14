-- uses: ranked_searches
SELECT * EXCLUDE (scope, broken, quality_reason, place)
FROM ranked_searches WHERE scope = 'first' AND place = 1 AND quality_reason IS NULL
