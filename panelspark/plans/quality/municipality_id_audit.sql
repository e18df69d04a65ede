-- uses: clean_ids
WITH codes AS (
    SELECT 'job_records' AS source_table, id_municipio AS code FROM job_records
    UNION ALL SELECT 'municipal_population', id_municipio FROM municipal_population
    UNION ALL SELECT 'municipal_gdp', id_municipio FROM municipal_gdp
    UNION ALL SELECT 'phone_density', id_municipio FROM phone_density
    UNION ALL SELECT 'human_development', id_municipio FROM human_development
    UNION ALL SELECT 'homicide_rates', codigo FROM homicide_rates
),
ids AS (
    SELECT source_table, coalesce(clean_id, '0000000') AS id FROM codes LEFT JOIN clean_ids USING (code)
    UNION ALL
    SELECT 'payment_months', printf('%07d', coalesce(TRY_CAST(trunc(municipio_ibge) AS BIGINT), 0)) FROM payment_months
),
directory AS (
    SELECT DISTINCT clean_id AS listed
    FROM municipalities JOIN clean_ids ON code = id_municipio
    WHERE clean_id <> '0000000'
)
SELECT source_table, count(id) AS n_rows, count(*) FILTER (id = '0000000') AS n_unreadable,
       count(DISTINCT nullif(id, '0000000')) AS n_ids, n_ids - count(DISTINCT listed) AS n_unknown,
       (SELECT count(*) FROM directory) - count(DISTINCT listed) AS n_uncovered
FROM unnest([
    'job_records', 'municipal_population', 'municipal_gdp', 'phone_density', 'human_development', 'payment_months',
    'homicide_rates'
]) AS sources(source_table)
LEFT JOIN ids USING (source_table)
LEFT JOIN directory ON listed = id
GROUP BY source_table
