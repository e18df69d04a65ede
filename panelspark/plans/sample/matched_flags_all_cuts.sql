-- uses: matching_master, paired_municipalities
SELECT id_municipio,
       (count(*) FILTER (cut = 'tercil'))::INT AS keep_match_tercil,
       (count(*) FILTER (cut = 'quartil'))::INT AS keep_match_quartil,
       (count(*) FILTER (cut = 'quintil'))::INT AS keep_match_quintil
FROM matching_master LEFT JOIN (SELECT * FROM paired_municipalities WHERE stage = 'caliper_0.25') USING (id_municipio)
GROUP BY ALL
