-- uses: booking_version_history
SELECT
    earlier.status_code AS from_status, later.status_code AS to_status,
    count(*) AS transitions, count(DISTINCT earlier.booking_id) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.status_code) AS share,
    avg((epoch_us(later.valid_from) - epoch_us(earlier.valid_from)) / 1e6) AS mean_seconds
FROM booking_version_history earlier
JOIN booking_version_history later
    ON later.booking_id = earlier.booking_id AND later.version_number = earlier.version_number + 1
GROUP BY earlier.status_code, later.status_code
