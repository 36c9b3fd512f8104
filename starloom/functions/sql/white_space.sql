-- The white space characters that are stripped from names.
SELECT string_agg(chr(code::INTEGER), '') FROM range(9, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\p{Z}\x09-\x0D\x1C-\x1F\x85]')
