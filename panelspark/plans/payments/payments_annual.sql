-- uses: payments_ingest
SELECT municipio_ibge, sigla_uf, data_base // 100 AS ano,
       coalesce(sum(quantidade), 0)::BIGINT AS quantidade, coalesce(sum(valor), 0) AS valor
FROM (SELECT DISTINCT data_base, municipio_ibge, sigla_uf, quantidade, valor FROM payments_ingest)
WHERE data_base BETWEEN 202011 AND 202412 AND municipio_ibge IS NOT NULL AND sigla_uf IS NOT NULL
GROUP BY ALL
