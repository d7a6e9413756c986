WITH ${orderloom.quality.export_source},
${orderloom.plans.built_model}
SELECT * FROM built_countries
