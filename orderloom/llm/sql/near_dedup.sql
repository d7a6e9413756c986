-- Exact: two sets that are 85% similar share one of the rarest 15% of the shingles of each.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM (${orderloom.llm.lowered_documents})
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
members AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY shingle) AS holders, count(*) OVER (PARTITION BY doc_id) AS size
    FROM members
),
prefixes AS (
    SELECT * FROM counted
    QUALIFY 100 * (row_number() OVER (PARTITION BY doc_id ORDER BY holders, shingle) - 1) <= 15 * size
),
sets AS (SELECT doc_id, list(shingle) AS shingles, count(*) AS size FROM members GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT DISTINCT x.doc_id AS a, y.doc_id AS b FROM prefixes x JOIN prefixes y USING (shingle))
    JOIN sets x ON x.doc_id = a
    JOIN sets y ON y.doc_id = b
    WHERE a != b AND 185 * len(list_intersect(x.shingles, y.shingles)) >= 85 * (x.size + y.size)
),
reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM reached LEFT JOIN sets USING (doc_id)
GROUP BY doc_id
