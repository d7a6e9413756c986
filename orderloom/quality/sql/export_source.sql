-- `source`: the export records, with empty text for null.
source AS (
    SELECT record_no, coalesce(COLUMNS(* EXCLUDE (record_no)), '') FROM export_records
)
