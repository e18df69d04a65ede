SELECT *, CASE WHEN division BETWEEN 1 AND 3 THEN 'Agro'
               WHEN division BETWEEN 5 AND 33 THEN 'Industria'
               WHEN division = 84 THEN 'Setor Publico'
               ELSE 'Servicos' END AS setor
FROM (SELECT *, TRY_CAST(regexp_extract(cnae, '^[0-9]{2}') AS INT) AS division FROM firm_sites)
