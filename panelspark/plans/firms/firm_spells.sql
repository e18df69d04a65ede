SELECT cnpj_basico,
       coalesce(TRY_CAST(regexp_extract(data_ini, '^ *([0-9]{1,8}) *$', 1) AS INT) // 10000, 0) AS ano_ini,
       coalesce(TRY_CAST(regexp_extract(data_fim, '^ *([0-9]{1,8}) *$', 1) AS INT) // 10000, 0) AS ano_fim
FROM firm_registry
WHERE opcao_mei = 'S'
