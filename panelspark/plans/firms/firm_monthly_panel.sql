-- uses: site_events
WITH flows AS (
    SELECT mun, dated // 100 AS happened, sum(entrada) AS entrada, sum(saida) AS saida
    FROM site_events
    WHERE opcao_mei = 'S' AND dated // 100 % 100 BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT *, ln(1 + greatest(estoque_mei, 0)) AS log_estoque
FROM (
    SELECT mun, anomes::INT AS anomes,
           sum(if(happened = anomes, entrada, 0))::BIGINT AS entradas,
           sum(if(happened = anomes, saida, 0))::BIGINT AS saidas,
           sum(if(happened <= anomes, entrada - saida, 0))::BIGINT AS estoque_mei
    FROM flows, range(201901, 202413) AS months(anomes)
    WHERE anomes % 100 BETWEEN 1 AND 12
    GROUP BY ALL
)
