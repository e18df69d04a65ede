-- uses: matching_samples, paired_municipalities
WITH members AS (
    SELECT 'before' AS stage, * FROM matching_samples
    UNION ALL
    SELECT stage, s.* FROM matching_samples s JOIN paired_municipalities USING (cut, id_municipio)
),
grid AS (
    SELECT *
    FROM unnest(['before', 'caliper_0.25', 'caliper_0.5', 'caliper_1', 'no_caliper']) s(stage),
         unnest(['idhm_e', 'densidade_tel', 'log_populacao', 'log_pib_per_capita', 'taxa_homicidio']) c(covariate)
),
moments AS (
    SELECT stage, covariate, count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
           avg(x) FILTER (arm = 1) AS mean_treated, avg(x) FILTER (arm = 0) AS mean_control,
           var_samp(x) FILTER (arm = 1) AS v1, var_samp(x) FILTER (arm = 0) AS v0
    FROM grid LEFT JOIN (
        UNPIVOT (SELECT * FROM members WHERE cut = 'quintil')
        ON idhm_e, densidade_tel, log_populacao, log_pib_per_capita, taxa_homicidio INTO NAME covariate VALUE x
    ) USING (stage, covariate)
    GROUP BY ALL
)
SELECT * EXCLUDE (v1, v0),
       (mean_treated - mean_control)
       / sqrt(nullif(max(v1) FILTER (stage = 'before') OVER (PARTITION BY covariate), 0)) AS smd,
       v1 / nullif(v0, 0) AS variance_ratio
FROM moments
