WITH parts AS (
    SELECT doc_id,
           coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
twins AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) AS steps(step) GROUP BY doc_id
),
measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(lines) AS n_lines,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len([word FOR word IN words IF NOT regexp_matches(word, '\p{L}')]) AS n_letterless_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)
),
ledger AS (
    SELECT *,
           1 * (n_words < 50)::BIGINT
           + 2 * (100 * n_repeat_words > 50 * n_words)::BIGINT
           + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
           + 8 * (100 * n_capitals > 50 * word_chars)::BIGINT
           + 16 * (100 * n_letterless_words > 30 * n_words)::BIGINT
           + 32 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
           + 64 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
           + 128 * (100 * n_bullet_lines > 90 * n_lines)::BIGINT
           + 256 * (100 * n_ellipsis_lines > 30 * n_lines)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failures % 4 != 0 AS base_failed,
       failures % 64 = 0 AS kept,
       n_lines, n_capitals, n_letterless_words, n_bullet_lines, n_ellipsis_lines, failures,
       2 AS policy_version
FROM ledger
