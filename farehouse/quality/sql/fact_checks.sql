-- uses: ranked_facts
-- The ten checks on the facts of each delivery, before and after cleaning.
WITH subjects AS (
    SELECT *, unnest([false, true]) AS cleaned
    FROM (SELECT *, unnest(['first', 'next']) AS scope FROM (SELECT unnest(['booking', 'search']) AS dataset))
), per_key AS (
    SELECT
        s.dataset, s.scope, s.cleaned, key_value, count(place) AS copies,
        count(*) FILTER (origin = destination) AS circular,
        count(*) FILTER (direction_type <> if(return_date IS NULL, 'oneway', 'roundtrip')) AS misdirected,
        count(place) FILTER (created_at IS NULL) AS undated,
        count(*) FILTER (amount < 0) AS negative
    FROM subjects s
    LEFT JOIN ranked_facts f
        ON f.dataset = s.dataset AND f.scope = s.scope AND (NOT cleaned OR (place = 1 AND quality_reason IS NULL))
    GROUP BY ALL
), measured AS (
    SELECT
        dataset, scope, cleaned, sum(copies)::BIGINT AS row_count,
        dataset || unnest([
            '_origin_destination_not_equal', '_direction_consistency', '_created_at_timestamp_compatibility',
            if(dataset = 'booking', '_negative_total_absent', '_negative_price_absent'), '_clean_duplicate_grain_zero'
        ]) AS name,
        unnest([sum(circular), sum(misdirected), sum(undated), sum(negative), count(*) FILTER (copies > 1)])::BIGINT
            AS metric_value
    FROM per_key GROUP BY dataset, scope, cleaned
)
SELECT *, if(metric_value = 0, 'pass', 'fail') AS status FROM measured
