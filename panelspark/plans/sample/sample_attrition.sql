-- uses: matched_flags, buffered_controls
SELECT cod_regiao, arm, fate, count(*) AS n_municipios, sum(populacao) AS populacao
FROM (
    SELECT cod_regiao, populacao, CASE treat_quintil WHEN 1 THEN 'treated' WHEN 0 THEN 'control' ELSE 'none' END AS arm,
           CASE WHEN intensidade_relativa IS NULL THEN 'no_intensity'
                WHEN treat_quintil IS NULL THEN 'unlabelled'
                WHEN id_municipio IN (SELECT id_municipio FROM buffered_controls WHERE cut = 'quintil') THEN 'buffered'
                WHEN populacao <= 0 OR pib_per_capita <= 0 THEN 'no_covariates'
                WHEN keep_match_quintil = 0 THEN 'unmatched'
                ELSE 'matched' END AS fate
    FROM matched_flags
)
GROUP BY ALL
