-- uses: firm_flows, firm_stock_panel
WITH opening AS (
    SELECT mun, coalesce(setor, 'Total') AS setor, sum(entradas - saidas) AS carried
    FROM firm_flows
    WHERE ano < 2016
    GROUP BY GROUPING SETS ((mun, firm_flows.setor), (mun))
)
SELECT *, ln(1 + greatest(estoque_mei, 0)) AS log_estoque
FROM (
    SELECT mun, setor, ano, entradas, saidas, (estoque_mei + coalesce(carried, 0))::BIGINT AS estoque_mei
    FROM firm_stock_panel LEFT JOIN opening USING (mun, setor)
)
