-- uses: intensity_ranks, firm_stock_panel, study_cells
WITH changes AS (
    SELECT id_municipio, quintil AS bin, c.setor,
           avg(coalesce(log_estoque, 0)) FILTER (c.ano >= 2021)
           - avg(coalesce(log_estoque, 0)) FILTER (c.ano < 2021) AS change
    FROM intensity_ranks
    JOIN municipalities USING (id_municipio)
    JOIN study_cells c ON true
    LEFT JOIN firm_stock_panel f ON mun = id_municipio_rf AND f.setor = c.setor AND f.ano = c.ano
    GROUP BY ALL
),
bins AS (SELECT setor, bin, count(*) AS n, avg(change) AS mean, var_pop(change) AS variance FROM changes GROUP BY ALL)
SELECT setor, high.bin, high.n AS n_treated, low.n AS n_control, high.mean - low.mean AS att,
       sqrt(high.variance / high.n + low.variance / low.n) AS se
FROM bins high JOIN bins low USING (setor)
WHERE high.bin > 1 AND low.bin = 1
