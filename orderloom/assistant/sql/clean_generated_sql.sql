WITH raw AS (
    SELECT reply_id, reply,
           '^[\pZ\x09-\x0D\x1C-\x1F\x85]+|[\pZ\x09-\x0D\x1C-\x1F\x85]+$' AS outer_space
    FROM sql_replies
),
steps AS (
    SELECT reply_id,
           regexp_replace(replace(replace(reply, '```sql', ''), '`', ''), outer_space, '', 'g')
               AS unfenced,
           CASE WHEN lower(left(unfenced, 4)) = 'sql '
                THEN regexp_replace(substr(unfenced, 5), outer_space, '', 'g')
                ELSE unfenced END AS without_word,
           CASE WHEN lower(left(without_word, 4)) = 'sql' || chr(10)
                THEN regexp_replace(substr(without_word, 5), outer_space, '', 'g')
                ELSE without_word END AS without_line,
           regexp_replace(rtrim(without_line, ';'), outer_space, '', 'g') AS bare
    FROM raw
)
SELECT reply_id,
       replace(replace(bare, 'COUNT(id)', 'COUNT(*)'), 'count(id)', 'COUNT(*)') AS sql_text
FROM steps
