SELECT ano, id_municipio,
       (SELECT nome FROM municipalities m WHERE m.id_municipio = j.id_municipio) AS id_municipio_nome,
       quantidade_vinculos_ativos, cnae_2
FROM job_records j
WHERE ano > 2015
