-- uses: matching_samples, paired_municipalities
SELECT id_municipio, pair_id, arm AS treat_quintil, 1e0 AS weight, cod_regiao,
       idhm_e, densidade_tel, log_populacao, log_pib_per_capita, taxa_homicidio
FROM matching_samples JOIN paired_municipalities USING (cut, id_municipio)
WHERE cut = 'quintil' AND stage = 'caliper_0.25'
