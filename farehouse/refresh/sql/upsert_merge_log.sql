-- uses: upsert_mart
WITH stored AS (
    SELECT 2 AS merge_number, booking_id FROM booking_enriched UNION ALL SELECT 3, booking_id FROM upsert_mart
), offered AS (
    SELECT unnest(if(scope = 'first', [1], [2, 3])) AS merge_number, booking_id
    FROM scoped_marts WHERE scope IN ('first', 'next')
), counted AS (
    SELECT
        n AS merge_number,
        (SELECT count(*) FROM offered WHERE merge_number = n) AS batch_rows,
        (SELECT count(*) FROM stored WHERE merge_number = n) AS stored_rows,
        (SELECT count(*) FROM offered ANTI JOIN stored USING (merge_number, booking_id) WHERE merge_number = n)
            AS unknown_rows,
        (SELECT count(*) FROM stored SEMI JOIN offered USING (merge_number, booking_id) WHERE merge_number = n)
            AS known_rows,
        (SELECT count(*) FROM (
            SELECT booking_id FROM offered SEMI JOIN stored USING (merge_number, booking_id)
            WHERE merge_number = n GROUP BY ALL HAVING count(*) > 1
        )) AS ambiguous_keys
    FROM range(1, 4) AS merges(n)
)
SELECT
    merge_number, if(ambiguous_keys > 0, 'refused', 'merged') AS status, batch_rows, ambiguous_keys,
    if(ambiguous_keys > 0, 0, unknown_rows) AS inserted_rows, if(ambiguous_keys > 0, 0, known_rows) AS updated_rows,
    stored_rows - updated_rows AS kept_rows, stored_rows + inserted_rows AS mart_rows
FROM counted
