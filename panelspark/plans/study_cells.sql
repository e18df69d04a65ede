SELECT setor, ano::INT AS ano
FROM unnest(['Agro', 'Industria', 'Servicos', 'Setor Publico', 'Total']) AS sectors(setor),
     range(2016, 2025) AS years(ano)
