-- Employer filings with the name of their municipality. The directory has one row per id.
-- Both inputs are plain scans, so adaptive execution can broadcast a small directory or split a hot municipality.
SELECT ano, id_municipio, nome AS id_municipio_nome, quantidade_vinculos_ativos, cnae_2
FROM job_records
LEFT JOIN municipalities USING (id_municipio)
WHERE ano >= :first_year
