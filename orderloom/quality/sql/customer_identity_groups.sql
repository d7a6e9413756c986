WITH RECURSIVE plain AS (
    SELECT record_no, nullif(regexp_replace(
               trim(lower(COLUMNS(['customer_name', 'address', 'city', 'country'])), ' '),
               ' +', ' ', 'g'), '')
    FROM export_records
),
links AS (
    SELECT a.record_no AS one, b.record_no AS other FROM plain a JOIN plain b USING (customer_name)
    UNION
    SELECT a.record_no, b.record_no FROM plain a JOIN plain b USING (address, city, country)
),
reach AS (
    SELECT record_no, record_no AS reached FROM plain
    UNION
    SELECT record_no, other FROM reach JOIN links ON one = reached
),
labelled AS (SELECT record_no, min(reached) AS group_id FROM reach GROUP BY record_no)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
