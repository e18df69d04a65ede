-- uses: site_events
SELECT mun, setor, dated // 10000 AS ano, sum(entrada)::BIGINT AS entradas, sum(saida)::BIGINT AS saidas,
       count(DISTINCT shard_no) AS n_shards
FROM site_events
WHERE opcao_mei = 'S'
GROUP BY ALL
