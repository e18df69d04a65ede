-- uses: labelled_by_cut, buffered_controls
SELECT id_municipio, treat_quintil, cod_regiao, longitude, latitude
FROM labelled_by_cut ANTI JOIN buffered_controls USING (cut, id_municipio)
WHERE cut = 'quintil' AND arm IS NOT NULL
