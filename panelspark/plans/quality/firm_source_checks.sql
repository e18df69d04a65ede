-- uses: dated_registry
UNPIVOT (
    SELECT * FROM (
        SELECT count(*) FILTER (copies > 1) AS repeated_firm,
               count(*) FILTER (opcao_mei IS NULL OR opcao_mei NOT IN ('S', 'N')) AS unknown_flag,
               count(*) FILTER (opcao_mei = 'S' AND started IS NULL) AS no_start,
               count(*) FILTER (opcao_mei = 'S' AND ended < started) AS end_before_start,
               count(*) FILTER (opcao_mei = 'S' AND cnpj_basico NOT IN (SELECT cnpj_basico FROM firm_sites)) AS no_site
        FROM (SELECT *, count(*) OVER (PARTITION BY cnpj_basico) AS copies FROM dated_registry)
    ), (
        SELECT count(*) FILTER (copies > 1) AS repeated_site,
               count(*) FILTER (cnpj_basico NOT IN (SELECT cnpj_basico FROM firm_registry)) AS not_registered,
               count(*) FILTER (mun IS NULL) AS null_mun,
               count(mun) FILTER (mun NOT IN (SELECT id_municipio_rf FROM municipalities)) AS unknown_mun,
               count(*) FILTER (cnae IS NULL OR NOT regexp_full_match(cnae, '[0-9]{7}')) AS bad_cnae
        FROM (SELECT *, count(*) OVER (PARTITION BY cnpj_basico, cnpj_ordem) AS copies FROM firm_sites)
    )
) ON COLUMNS(*) INTO NAME check_name VALUE n_rows
