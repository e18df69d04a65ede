-- uses: labelled_by_cut, buffered_controls
SELECT cut, arm, id_municipio, cod_regiao, idhm_e, densidade_tel,
       ln(populacao) AS log_populacao, ln(pib_per_capita) AS log_pib_per_capita, taxa_homicidio
FROM labelled_by_cut ANTI JOIN buffered_controls USING (cut, id_municipio)
WHERE arm IS NOT NULL AND populacao > 0 AND pib_per_capita > 0
