-- uses: white_space
SELECT airports.* REPLACE (
    upper(trim(airport_code, (FROM white_space))) AS airport_code,
    upper(trim(country_code, (FROM white_space))) AS country_code
)
FROM airports
