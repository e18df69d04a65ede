-- uses: clean_ids
SELECT coalesce(clean_id, '0000000') AS id_municipio, municipio,
       CASE WHEN regexp_full_match(taxa_2019, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(taxa_2019 AS DOUBLE) END AS taxa_homicidio
FROM homicide_rates LEFT JOIN clean_ids ON code = codigo
