WITH ${orderloom.quality.export_source},
${orderloom.quality.checked_records}
SELECT *,
       reason NOT IN ('short_quantity', 'short_date') AS blocks_model,
       reason <> 'name_without_space' AS blocks_flat
FROM faults
