-- uses: nearest_treated_distance, firm_stock_panel
WITH changes AS (
    SELECT id_municipio, setor,
           CASE WHEN km >= 60 THEN 60 WHEN km >= 30 THEN 30 WHEN km >= 15 THEN 15 ELSE 0 END AS ring_km,
           avg(log_estoque) FILTER (ano >= 2021) - avg(log_estoque) FILTER (ano < 2021) AS change
    FROM nearest_treated_distance
    JOIN municipalities USING (id_municipio)
    JOIN firm_stock_panel ON mun = id_municipio_rf
    WHERE treat_quintil = 0 AND km IS NOT NULL
    GROUP BY ALL
)
SELECT *, mean_change - max(mean_change) FILTER (ring_km = 60) OVER (PARTITION BY setor) AS excess
FROM (
    SELECT setor, ring_km, count(*) AS n_municipios, avg(change) AS mean_change, sqrt(var_pop(change) / count(*)) AS se
    FROM changes
    GROUP BY ALL
)
