-- uses: analysis_panel
SELECT placebo_year, setor,
       count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
       avg(change) FILTER (arm = 1) - avg(change) FILTER (arm = 0) AS att,
       sqrt(var_pop(change) FILTER (arm = 1) / n_treated + var_pop(change) FILTER (arm = 0) / n_control) AS se
FROM (
    SELECT placebo_year, id_municipio, setor, treat_quintil AS arm,
           avg(log_estoque) FILTER (ano >= placebo_year) - avg(log_estoque) FILTER (ano < placebo_year) AS change
    FROM analysis_panel, unnest([2017, 2018, 2019]) AS years(placebo_year)
    WHERE keep_match_quintil = 1 AND ano <= 2019
    GROUP BY ALL
)
GROUP BY placebo_year, setor
HAVING n_treated > 0 AND n_control > 0
