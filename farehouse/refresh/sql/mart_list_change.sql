-- uses: booking_enriched
WITH places AS (
    SELECT upper(trim(COLUMNS('_code'), (FROM white_space))), city, timezone FROM airports_next
)
SELECT booking.* REPLACE (
    seller.name AS provider_name, seller.slug AS provider_slug, seller.is_active AS provider_is_active,
    start.city AS origin_city, start.country_code AS origin_country_code, start.timezone AS origin_timezone,
    goal.city AS destination_city, goal.country_code AS destination_country_code, goal.timezone AS destination_timezone
)
FROM (SELECT DISTINCT ON (booking_id) * FROM booking_enriched) AS booking
LEFT JOIN providers_next AS seller ON seller.id = provider_id
LEFT JOIN places AS start ON start.airport_code = origin_airport_code
LEFT JOIN places AS goal ON goal.airport_code = destination_airport_code
