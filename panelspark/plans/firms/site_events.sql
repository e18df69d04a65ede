-- uses: dated_registry, classified_sites
WITH pairs AS (
    SELECT * FROM dated_registry JOIN classified_sites USING (cnpj_basico) WHERE mun IS NOT NULL
)
SELECT cnpj_basico, opcao_mei, shard_no, mun, setor, started AS dated, 1 AS entrada, 0 AS saida
FROM pairs WHERE started > 0
UNION ALL
SELECT cnpj_basico, opcao_mei, shard_no, mun, setor, ended, 0, 1
FROM pairs WHERE ended > 0
