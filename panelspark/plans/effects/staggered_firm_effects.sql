-- uses: adoption_cohorts, firm_stock_panel
WITH panel AS (
    SELECT id_municipio, ano_tratamento, setor, ano, log_estoque
    FROM adoption_cohorts JOIN municipalities USING (id_municipio) JOIN firm_stock_panel ON mun = id_municipio_rf
),
changes AS (
    SELECT p.setor, cohort, p.ano, (p.ano_tratamento > 0)::INT AS arm, p.log_estoque - b.log_estoque AS change
    FROM (SELECT DISTINCT ano_tratamento AS cohort FROM panel WHERE ano_tratamento > 0)
    JOIN panel p ON p.ano_tratamento IN (0, cohort)
    JOIN panel b ON b.id_municipio = p.id_municipio AND b.setor = p.setor AND b.ano = least(p.ano, cohort) - 1
)
SELECT setor, cohort, ano, (ano >= cohort)::INT AS post,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se
FROM changes
GROUP BY setor, cohort, ano
HAVING n_treated > 0 AND n_control > 0
