-- uses: firm_stock_panel
SELECT nivel, area, setor, ano, count(DISTINCT mun) AS n_municipios,
       sum(entradas)::BIGINT AS entradas, sum(saidas)::BIGINT AS saidas, sum(estoque_mei)::BIGINT AS estoque_mei
FROM (
    SELECT p.*,
           unnest(['state', 'region', 'country']) AS nivel,
           unnest([coalesce(sigla_uf, 'unknown'), coalesce(left(id_municipio, 1), 'unknown'), 'all']) AS area
    FROM firm_stock_panel p LEFT JOIN municipalities ON id_municipio_rf = mun
)
GROUP BY ALL
