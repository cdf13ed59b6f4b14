-- uses: booking_enriched
WITH batch AS (
    SELECT * EXCLUDE (scope) FROM scoped_marts WHERE scope = 'next'
), accepted AS (
    FROM batch WHERE NOT EXISTS (
        SELECT booking_id FROM batch SEMI JOIN booking_enriched USING (booking_id) GROUP BY ALL HAVING count(*) > 1
    )
)
SELECT * FROM booking_enriched ANTI JOIN accepted USING (booking_id)
UNION ALL SELECT accepted.* FROM accepted LEFT JOIN booking_enriched USING (booking_id)
