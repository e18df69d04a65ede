-- uses: site_events
SELECT 'per_site' AS counting_rule, setor, dated // 10000 AS ano,
       sum(entrada)::BIGINT AS entradas, sum(saida)::BIGINT AS saidas
FROM site_events WHERE opcao_mei = 'S' GROUP BY ALL
UNION ALL
SELECT 'with_former_members', setor, dated // 10000, sum(entrada)::BIGINT, sum(saida)::BIGINT
FROM site_events GROUP BY ALL
UNION ALL
SELECT 'per_firm', setor, dated // 10000,
       count(DISTINCT cnpj_basico) FILTER (entrada = 1), count(DISTINCT cnpj_basico) FILTER (saida = 1)
FROM site_events WHERE opcao_mei = 'S' GROUP BY ALL
