-- uses: jobs_by_sector, jobs_panel
WITH cells AS (
    SELECT *, count(*) AS n FROM (
        SELECT 'jobs_by_sector' AS panel, id_municipio AS unit_id, setor, ano FROM jobs_by_sector
        UNION ALL SELECT 'jobs_panel', id_municipio, setor, ano FROM jobs_panel
        UNION ALL SELECT 'county_panel', countyreal::VARCHAR, '', ano FROM county_panel
    )
    WHERE unit_id IS NOT NULL
    GROUP BY ALL
)
SELECT panel, unit_id, setor, ano, coalesce(n, 0) AS n_rows, if(n IS NULL, 'missing', 'repeated') AS problem
FROM (SELECT DISTINCT panel, unit_id FROM cells)
JOIN (SELECT DISTINCT panel, setor FROM cells) USING (panel)
JOIN (SELECT DISTINCT panel, ano FROM cells) USING (panel)
LEFT JOIN cells USING (panel, unit_id, setor, ano)
WHERE n IS DISTINCT FROM 1
