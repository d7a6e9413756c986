WITH ${orderloom.quality.export_source},
${orderloom.plans.flat_lines}
SELECT * FROM flat_lines
