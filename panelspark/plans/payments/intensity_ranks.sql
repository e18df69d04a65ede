-- uses: ranked_intensity
SELECT id_municipio, intensidade_relativa, rank_no, tercil, quartil, quintil FROM ranked_intensity
