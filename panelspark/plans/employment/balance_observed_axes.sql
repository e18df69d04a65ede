-- uses: numerically_classified_filings
WITH filings AS (SELECT *, 1 AS present FROM numerically_classified_filings),
grid AS (
    SELECT *
    FROM (SELECT DISTINCT id_municipio FROM filings), (SELECT DISTINCT setor FROM filings),
         (SELECT DISTINCT ano FROM filings)
)
SELECT id_municipio, setor, ano, coalesce(sum(quantidade_vinculos_ativos), 0)::BIGINT AS quantidade_vinculos_ativos,
       (count(present) = 0)::INT AS inserted
FROM grid LEFT JOIN filings USING (id_municipio, setor, ano)
GROUP BY ALL
