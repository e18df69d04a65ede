-- uses: matching_samples
-- Whitens by Gram-Schmidt: each step scales the first remaining covariate and removes it from the others.
-- This needs a pooled covariance of full rank.
WITH RECURSIVE whitened AS (
    SELECT cut, arm, id_municipio, []::DOUBLE[] AS done,
           [idhm_e, densidade_tel, log_populacao, log_pib_per_capita, taxa_homicidio] AS x
    FROM matching_samples
    UNION ALL
    SELECT cut, arm, id_municipio, list_append(done, x[1] / sqrt(sum(lead * lead) OVER sample_of_cut / (n - 2))),
           [x[2] - x[1] * sum(lead * x[2]) OVER sample_of_cut / sum(lead * lead) OVER sample_of_cut,
            x[3] - x[1] * sum(lead * x[3]) OVER sample_of_cut / sum(lead * lead) OVER sample_of_cut,
            x[4] - x[1] * sum(lead * x[4]) OVER sample_of_cut / sum(lead * lead) OVER sample_of_cut,
            x[5] - x[1] * sum(lead * x[5]) OVER sample_of_cut / sum(lead * lead) OVER sample_of_cut]
    FROM (
        SELECT *, x[1] - avg(x[1]) OVER (PARTITION BY cut, arm) AS lead, count(*) OVER (PARTITION BY cut) AS n
        FROM whitened
        WHERE len(done) < 5
    )
    WHERE n >= 3
    WINDOW sample_of_cut AS (PARTITION BY cut)
),
units AS (
    SELECT cut, arm, id_municipio, cod_regiao, done,
           [idhm_e / stddev(idhm_e) OVER sample_of_cut,
            densidade_tel / stddev(densidade_tel) OVER sample_of_cut,
            log_populacao / stddev(log_populacao) OVER sample_of_cut,
            log_pib_per_capita / stddev(log_pib_per_capita) OVER sample_of_cut,
            taxa_homicidio / stddev(taxa_homicidio) OVER sample_of_cut] AS scaled
    FROM matching_samples JOIN whitened USING (cut, arm, id_municipio)
    WHERE len(done) = 5
    WINDOW sample_of_cut AS (PARTITION BY cut)
)
SELECT cut, t.id_municipio AS treated_id, c.id_municipio AS control_id, cod_regiao,
       list_distance(t.done, c.done) AS distance,
       list_max([abs(t.scaled[i] - c.scaled[i]) FOR i IN range(1, 6)]) AS widest_gap
FROM units t JOIN units c USING (cut, cod_regiao)
WHERE t.arm = 1 AND c.arm = 0
