SELECT cnpj_basico, opcao_mei,
       CASE WHEN ini // 10000 > 1900 THEN ini END AS started,
       CASE WHEN fim // 10000 > 1900 THEN fim END AS ended
FROM (
    SELECT *,
           TRY_CAST(regexp_extract(data_ini, '^ *([0-9]{8}) *$', 1) AS INT) AS ini,
           TRY_CAST(regexp_extract(data_fim, '^ *([0-9]{8}) *$', 1) AS INT) AS fim
    FROM firm_registry
)
