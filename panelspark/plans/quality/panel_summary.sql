-- uses: jobs_by_sector, jobs_panel, firm_flows, firm_stock_panel
SELECT panel, count(ano) AS n_rows, count(DISTINCT unit_id) AS n_units, count(DISTINCT setor) AS n_sectors,
       count(DISTINCT ano) AS n_years, min(ano) AS first_year, max(ano) AS last_year, max(measure)::DOUBLE AS max_value
FROM unnest(['jobs_by_sector', 'jobs_panel', 'firm_flows', 'firm_stock_panel']) AS panels(panel)
LEFT JOIN (
    SELECT 'jobs_by_sector' AS panel, id_municipio AS unit_id, setor, ano, quantidade_vinculos_ativos AS measure
    FROM jobs_by_sector
    UNION ALL SELECT 'jobs_panel', id_municipio, setor, ano, quantidade_vinculos_ativos FROM jobs_panel
    UNION ALL SELECT 'firm_flows', mun::VARCHAR, setor, ano, estoque_mei FROM firm_flows
    UNION ALL SELECT 'firm_stock_panel', mun::VARCHAR, setor, ano, estoque_mei FROM firm_stock_panel
) USING (panel)
GROUP BY panel
