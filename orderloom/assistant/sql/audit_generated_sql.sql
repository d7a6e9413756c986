WITH worded AS (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(coalesce(reply, ''), '\w+')] AS words
    FROM sql_replies
)
SELECT asked_at::DATE AS asked_on, count(*) AS replies,
       count(*) FILTER (len(words) = 0) AS wordless,
       count(*) FILTER (contains(reply, '```')) AS fenced,
       count(*) FILTER (list_has_any(words, ['id', 'order_id', 'customer_id', 'product_id']))
           AS with_id,
       count(*) FILTER (words[1] NOT IN ('select', 'with')) AS not_plain_select
FROM worded
GROUP BY ALL
