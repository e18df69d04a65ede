-- uses: jobs_panel, adoption_cohorts
SELECT id_municipio, setor, ano, quantidade_vinculos_ativos, log_estoque, ano_tratamento,
       CASE WHEN ano_tratamento > 0 THEN ano - ano_tratamento END AS event_time
FROM jobs_panel LEFT JOIN adoption_cohorts USING (id_municipio)
