-- uses: numerically_classified_filings
WITH filings AS (SELECT * FROM numerically_classified_filings WHERE ano > 2015),
grid AS (
    SELECT *
    FROM (SELECT DISTINCT id_municipio FROM filings), (SELECT DISTINCT ano FROM filings),
         unnest(['Agro', 'Industria', 'Servicos', 'Setor Publico']) AS sectors(setor)
)
SELECT *, CASE WHEN quantidade_vinculos_ativos > -1 THEN ln(1 + quantidade_vinculos_ativos) END AS log_estoque
FROM (
    SELECT id_municipio, setor, ano, coalesce(sum(quantidade_vinculos_ativos), 0)::DOUBLE AS quantidade_vinculos_ativos
    FROM grid LEFT JOIN filings USING (id_municipio, setor, ano)
    GROUP BY ALL
)
