-- uses: scoped_marts
SELECT * EXCLUDE (scope) FROM scoped_marts WHERE scope = 'first'
