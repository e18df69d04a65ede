-- uses: labelled_by_cut
SELECT cut, o.id_municipio, o.arm, t.id_municipio AS treated_id, (o.cod_regiao = t.cod_regiao)::INT AS same_region,
       (o.longitude <> 0 OR o.latitude <> 0) AND (t.longitude <> 0 OR t.latitude <> 0) AS both_located,
       2 * 6378.388 * asin(least(1, sqrt(
           sin(radians(t.latitude - o.latitude) / 2) ^ 2
           + cos(radians(t.latitude)) * cos(radians(o.latitude)) * sin(radians(t.longitude - o.longitude) / 2) ^ 2
       ))) AS km
FROM labelled_by_cut o JOIN labelled_by_cut t USING (cut)
WHERE t.arm = 1 AND o.arm IS DISTINCT FROM 1
