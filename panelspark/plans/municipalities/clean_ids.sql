SELECT code, printf('%07d', TRY_CAST(trunc(TRY_CAST(code AS DOUBLE)) AS BIGINT)) AS clean_id
FROM (
    SELECT id_municipio AS code FROM municipalities
    UNION SELECT id_municipio FROM municipal_population
    UNION SELECT id_municipio FROM municipal_gdp
    UNION SELECT id_municipio FROM phone_density
    UNION SELECT id_municipio FROM human_development
    UNION SELECT id_municipio FROM job_records
    UNION SELECT codigo FROM homicide_rates
)
WHERE regexp_full_match(code, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
