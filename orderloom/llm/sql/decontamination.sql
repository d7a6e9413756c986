WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (${orderloom.llm.lowered_documents})
),
items AS (
    SELECT item_id::VARCHAR AS item_id,
           regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS size
    FROM benchmark
),
windows AS (
    SELECT item_id, size,
           unnest([array_to_string(words[start : start + size - 1], ' ')
                   FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE len(words) > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded),
onward AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
),
stretches AS (
    SELECT doc_id, start, size, array_to_string(words[1 : size], ' ') AS passage
    FROM onward, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (size, passage)
),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item_id) AS items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(hit, 0) AS n_hit,
       coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
