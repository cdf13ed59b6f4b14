-- uses: ranked_searches
SELECT * EXCLUDE (scope, broken, place), place AS version_rank FROM ranked_searches WHERE scope = 'first'
