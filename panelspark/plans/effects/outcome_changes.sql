-- uses: analysis_panel
SELECT id_municipio, setor, treat_quintil, keep_match_quintil,
       avg(log_estoque) FILTER (post = 1) - avg(log_estoque) FILTER (post = 0) AS firms,
       avg(log_vinculos) FILTER (post = 1) - avg(log_vinculos) FILTER (post = 0) AS jobs
FROM analysis_panel
GROUP BY ALL
