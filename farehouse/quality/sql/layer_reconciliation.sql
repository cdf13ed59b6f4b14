-- uses: booking_typed, booking_reject, booking_clean, booking_enriched
SELECT
    currency,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'duplicate') AS duplicate_rows,
    count(*) FILTER (layer = 'invalid') AS invalid_rows,
    count(*) FILTER (layer = 'clean') AS clean_rows,
    count(*) FILTER (layer = 'mart') AS mart_rows,
    coalesce(sum(total) FILTER (layer = 'clean' AND isfinite(total)), 0) AS clean_total,
    coalesce(sum(total) FILTER (layer = 'mart' AND isfinite(total)), 0) AS mart_total,
    mart_rows = clean_rows AS balanced
FROM (
    SELECT 'raw' AS layer, currency, total FROM booking_typed
    UNION ALL SELECT if(reject_reason = 'duplicate_not_latest', 'duplicate', 'invalid'), currency, total
    FROM booking_reject
    UNION ALL SELECT 'clean', currency, total FROM booking_clean
    UNION ALL SELECT 'mart', currency, total FROM booking_enriched
)
GROUP BY currency
