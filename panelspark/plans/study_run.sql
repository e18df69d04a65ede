-- uses: payments_ingest, population_table, jobs_panel, firm_stock_panel, matched_flags
SELECT 1 AS stage_no, 'jobs_by_sector' AS stage, count(*) AS n_rows, 1 AS run_no FROM jobs_by_sector
UNION ALL SELECT 2, 'payments_ingest', count(*), 1 FROM payments_ingest
UNION ALL SELECT 3, 'population_table', count(*), 1 FROM population_table
UNION ALL SELECT 4, 'jobs_panel', count(*), 1 FROM jobs_panel
UNION ALL SELECT 5, 'firm_flows', count(*), 1 FROM firm_flows
UNION ALL SELECT 6, 'firm_stock_panel', count(*), 2 FROM firm_stock_panel
UNION ALL SELECT 7, 'adoption_treatment', count(*), 2 FROM adoption_treatment
UNION ALL SELECT 8, 'covariate_table', count(*), 2 FROM covariate_table
UNION ALL SELECT 9, 'matching_master', count(*), 2 FROM matching_master
UNION ALL SELECT 10, 'matched_flags', count(*), 2 FROM matched_flags
