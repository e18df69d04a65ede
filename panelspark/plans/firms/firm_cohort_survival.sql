-- uses: dated_registry, classified_sites
WITH spells AS (
    SELECT setor, started // 10000 AS ano_ini, ended // 10000 AS ano_fim
    FROM dated_registry JOIN classified_sites USING (cnpj_basico)
    WHERE opcao_mei = 'S' AND mun IS NOT NULL
)
SELECT *, n_active / n_entered AS survival
FROM (
    SELECT setor, ano_ini, idade::INT AS idade, count(*) AS n_entered,
           count(*) FILTER (ano_fim = ano_ini + idade) AS n_exits,
           count(*) FILTER (ano_fim IS NULL OR ano_fim > ano_ini + idade) AS n_active
    FROM spells JOIN range(9) AS ages(idade) ON ano_ini + idade <= 2024
    WHERE ano_ini >= 2016 AND (ano_fim IS NULL OR ano_fim >= ano_ini)
    GROUP BY ALL
)
