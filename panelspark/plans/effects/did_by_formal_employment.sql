-- uses: analysis_panel, outcome_changes
WITH strata AS (
    SELECT id_municipio, if(vinculos / populacao > median(vinculos / populacao) OVER (), 'high', 'low') AS stratum
    FROM analysis_panel
    WHERE keep_match_quintil = 1 AND setor = 'Total' AND ano = 2019
)
SELECT stratum, setor,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se
FROM (SELECT *, treat_quintil AS arm, firms AS change FROM outcome_changes JOIN strata USING (id_municipio))
GROUP BY stratum, setor
HAVING n_treated > 0 AND n_control > 0
