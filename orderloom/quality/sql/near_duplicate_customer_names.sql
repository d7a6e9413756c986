WITH names AS (
    SELECT DISTINCT country, city, customer_name,
           regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS plain
    FROM export_records
    WHERE country <> '' AND city <> '' AND customer_name <> ''
)
SELECT country, city, a.customer_name AS name_a, b.customer_name AS name_b,
       (a.plain <> b.plain)::BIGINT AS edits
FROM names a JOIN names b USING (country, city)
WHERE a.customer_name < b.customer_name
  -- The built-in distance counts bytes, and a code point has up to four.
  AND CASE WHEN levenshtein(a.plain, b.plain) <= 4 THEN list_bool_or([
        left(a.plain, n) = left(b.plain, n) AND (
            substr(a.plain, n + 2) IN (substr(b.plain, n + 1), substr(b.plain, n + 2))
            OR substr(a.plain, n + 1) = substr(b.plain, n + 2))
        FOR n IN generate_series(0, length(a.plain))]) END
