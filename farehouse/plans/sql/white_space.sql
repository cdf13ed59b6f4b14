-- The characters with the Unicode White_Space property, as one text.
SELECT string_agg(chr(code::INTEGER), '') AS chars
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\pZ\t-\r\x85]')
