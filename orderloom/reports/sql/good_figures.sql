-- `figures`: the lines of the target files that have four fields of the right types.
figures AS (
    SELECT line_no, split_part(line_text, ',', 1) AS Quarter,
           try_cast(trim(split_part(line_text, ',', 2)) AS BIGINT) AS Year,
           try_cast(trim(split_part(line_text, ',', 3)) AS BIGINT) AS CustomerID,
           try_cast(trim(split_part(line_text, ',', 4)) AS DECIMAL(18, 4)) AS planned
    FROM (SELECT * FROM target_lines QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))
    WHERE regexp_full_match(
        line_text, '[^,]*(, *[0-9]{1,18} *){2}, *[+-]?[0-9]{1,9}(\.[0-9]{1,4})? *')
)
