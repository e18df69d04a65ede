-- uses: analysis_panel
WITH outcomes AS (
    SELECT id_municipio, setor, ano, treat_quintil AS arm,
           unnest(['firms', 'jobs']) AS outcome, unnest([log_estoque, log_vinculos]) AS y
    FROM analysis_panel
    WHERE keep_match_quintil = 1
)
SELECT outcome, setor, ano, ano - 2021 AS event_time,
       avg(y) FILTER (arm = 1) AS mean_treated, avg(y) FILTER (arm = 0) AS mean_control,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se
FROM (
    SELECT o.*, o.y - b.y AS change
    FROM outcomes o JOIN outcomes b USING (id_municipio, setor, outcome)
    WHERE b.ano = 2020
)
GROUP BY outcome, setor, ano
HAVING n_treated > 0 AND n_control > 0
