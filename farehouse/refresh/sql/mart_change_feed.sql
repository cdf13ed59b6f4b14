-- uses: booking_enriched, mart_incremental_refresh
WITH differing AS (
    SELECT 'old' AS side, * FROM (FROM booking_enriched EXCEPT ALL FROM mart_incremental_refresh)
    UNION ALL SELECT 'new', * FROM (FROM mart_incremental_refresh EXCEPT ALL FROM booking_enriched)
), cells AS (
    UNPIVOT (SELECT booking_id, [COLUMNS(* EXCLUDE (side, booking_id))::VARCHAR] FROM differing)
    ON COLUMNS(* EXCLUDE (booking_id)) INTO NAME column_name VALUE cell
), per_booking AS (
    SELECT booking_id, string_agg(column_name, ',' ORDER BY column_name) FILTER (differs) AS column_names
    FROM (SELECT booking_id, column_name, count(DISTINCT cell) > 1 AS differs FROM cells GROUP BY ALL)
    GROUP BY ALL
), sizes AS (
    SELECT booking_id, count(*) FILTER (scope = 'first') AS old_rows, count(*) FILTER (scope = 'both') AS new_rows
    FROM scoped_marts GROUP BY ALL
)
SELECT
    sizes.booking_id,
    CASE WHEN old_rows = 0 THEN 'insert' WHEN new_rows = 0 THEN 'delete' ELSE 'update' END AS change_type,
    old_rows, new_rows, if(old_rows = 1 AND new_rows = 1, column_names, NULL) AS changed_columns
FROM per_booking JOIN sizes ON sizes.booking_id IS NOT DISTINCT FROM per_booking.booking_id
