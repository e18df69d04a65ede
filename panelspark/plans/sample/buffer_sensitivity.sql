-- uses: labelled_by_cut, distances_to_treated
SELECT *, n_removed / nullif(n_control, 0) AS share_removed
FROM (
    SELECT cut, radius_km, count(*) FILTER (arm = 1) AS n_treated, count(*) FILTER (arm = 0) AS n_control,
           count(*) FILTER (arm = 0 AND km < radius_km) AS n_removed
    FROM (SELECT * FROM unnest(['tercil', 'quartil', 'quintil']) c(cut), unnest([10, 20, 30, 50, 100]) r(radius_km))
    LEFT JOIN labelled_by_cut USING (cut)
    LEFT JOIN (SELECT cut, id_municipio, min(km) AS km FROM distances_to_treated GROUP BY ALL) USING (cut, id_municipio)
    GROUP BY ALL
)
