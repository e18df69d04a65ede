SELECT ano, j.sigla_uf, id_municipio, nome AS municipio_nome,
       coalesce(grau_instrucao_1985_2005, grau_instrucao_apos_2005) AS escolaridade,
       coalesce(sum(quantidade_vinculos_ativos), 0)::BIGINT AS total_vinculos
FROM job_records j JOIN municipalities USING (id_municipio)
WHERE j.sigla_uf IS NOT NULL AND escolaridade IS NOT NULL
GROUP BY ALL
