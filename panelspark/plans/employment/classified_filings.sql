SELECT *, CASE WHEN division BETWEEN 1 AND 3 THEN 'Agro'
               WHEN division BETWEEN 5 AND 33 THEN 'Industria'
               WHEN division = 84 THEN 'Setor Publico'
               WHEN division BETWEEN 35 AND 99 THEN 'Servicos'
               ELSE 'Outros' END AS setor
FROM (SELECT *, TRY_CAST(regexp_extract(cnae_2, '^[0-9]{2}') AS INT) AS division FROM job_records)
