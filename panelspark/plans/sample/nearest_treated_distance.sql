-- uses: matching_master, distances_to_treated
SELECT id_municipio, treat_quintil, first(treated_id ORDER BY d.km, treated_id) AS treated_id, min(d.km) AS km,
       count(*) FILTER (d.km < 30) AS n_treated_close
FROM matching_master
LEFT JOIN (SELECT * FROM distances_to_treated WHERE cut = 'quintil' AND both_located) d USING (id_municipio)
WHERE treat_quintil IS DISTINCT FROM 1 AND (longitude <> 0 OR latitude <> 0)
GROUP BY id_municipio, treat_quintil
